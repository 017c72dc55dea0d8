-- Services ranked by number of distinct bills, apartments unchecked.
WITH u AS (
  SELECT service_id, count(DISTINCT bill_id) AS times_used FROM monthly_bill GROUP BY service_id)
SELECT s.service_id, s.service_name, s.contractor_id, u.times_used,
       CAST(rank() OVER (ORDER BY u.times_used DESC) AS INTEGER) AS frequency_rank
FROM u JOIN service s ON s.service_id = u.service_id
