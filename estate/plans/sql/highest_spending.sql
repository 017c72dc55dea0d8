-- Services ranked by total billed amount over bills of known apartments.
WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill),
u AS (
  SELECT service_id, count(*) AS times_used FROM b
  WHERE apartment_no IN (SELECT apartment_no FROM apartment)
  GROUP BY service_id)
SELECT s.service_id, s.service_name, s.contractor_id,
       CAST(u.times_used * s.cost AS DECIMAL(19,4)) AS total_amount, u.times_used,
       CAST(rank() OVER (ORDER BY u.times_used * s.cost DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM u JOIN service s ON s.service_id = u.service_id
