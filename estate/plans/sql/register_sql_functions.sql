-- Per bill: contract status as of 2025-01-01, bill amount and the apartment's lifetime spend.
WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill),
spend AS (SELECT b.apartment_no, sum(s.cost) AS total FROM b JOIN service s ON s.service_id = b.service_id GROUP BY 1),
tot AS (
  SELECT a.apartment_no, CAST(coalesce(spend.total, 0) AS DECIMAL(19,4)) AS service_total
  FROM apartment a LEFT JOIN spend ON spend.apartment_no = a.apartment_no)
SELECT b.bill_id,
       CAST(CASE WHEN c.contract_end > DATE '2025-01-01' THEN 1 ELSE 0 END AS INTEGER) AS contract_ok,
       s.cost AS total_amount, CAST(coalesce(tot.service_total, 0) AS DECIMAL(19,4)) AS apartment_total
FROM b LEFT JOIN service s ON s.service_id = b.service_id
LEFT JOIN contractor c ON c.contractor_id = s.contractor_id
LEFT JOIN tot ON tot.apartment_no = b.apartment_no
