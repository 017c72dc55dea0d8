-- Contractors ranked by the total billed for their services.
WITH b AS (SELECT DISTINCT bill_id, service_id FROM monthly_bill),
x AS (
  SELECT s.contractor_id, count(DISTINCT s.service_id) AS services_billed, count(*) AS bills,
         coalesce(sum(s.cost), 0) AS total
  FROM b JOIN service s ON s.service_id = b.service_id GROUP BY s.contractor_id)
SELECT c.contractor_id, c.contract_end, x.services_billed, x.bills,
       CAST(x.total AS DECIMAL(19,4)) AS total_amount,
       CAST(rank() OVER (ORDER BY x.total DESC) AS INTEGER) AS spend_rank
FROM x JOIN contractor c ON c.contractor_id = x.contractor_id
