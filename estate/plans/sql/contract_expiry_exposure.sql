-- Contractors ending within 90 days after 2025-01-01 with their services' billing in the year before.
WITH c AS (
  SELECT * FROM contractor
  WHERE contract_end > DATE '2025-01-01' AND contract_end <= DATE '2025-04-01'),
s AS (SELECT service_id, contractor_id, cost FROM service WHERE contractor_id IN (SELECT contractor_id FROM c)),
b AS (
  SELECT DISTINCT bill_id, service_id FROM monthly_bill
  WHERE bill_date >= DATE '2024-01-02' AND bill_date < DATE '2025-01-01'),
per AS (
  SELECT s.contractor_id, count(*) AS n, sum(s.cost) AS amount
  FROM b JOIN s ON s.service_id = b.service_id GROUP BY s.contractor_id),
ns AS (SELECT contractor_id, count(*) AS services FROM s GROUP BY contractor_id)
SELECT c.contractor_id, c.contract_end, CAST(c.contract_end - DATE '2025-01-01' AS INTEGER) AS days_left,
       coalesce(ns.services, 0) AS services, coalesce(per.n, 0) AS recent_bills,
       CAST(coalesce(per.amount, 0) AS DECIMAL(19,4)) AS recent_amount
FROM c LEFT JOIN ns ON ns.contractor_id = c.contractor_id LEFT JOIN per ON per.contractor_id = c.contractor_id
