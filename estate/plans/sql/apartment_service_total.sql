-- Lifetime spend per apartment: current prices of all its distinct bills, 0 without any.
WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill),
spend AS (
  SELECT b.apartment_no, sum(s.cost) AS total
  FROM b JOIN service s ON s.service_id = b.service_id
  GROUP BY b.apartment_no)
SELECT a.apartment_no, a.building_id, a.tenant_count,
       CAST(coalesce(spend.total, 0) AS DECIMAL(19,4)) AS service_total
FROM apartment a LEFT JOIN spend ON spend.apartment_no = a.apartment_no
