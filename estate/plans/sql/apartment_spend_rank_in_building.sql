-- Apartments ranked by lifetime spend within their building.
WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill),
spend AS (SELECT b.apartment_no, sum(s.cost) AS total FROM b JOIN service s ON s.service_id = b.service_id GROUP BY 1),
tot AS (
  SELECT a.building_id, a.apartment_no, CAST(coalesce(spend.total, 0) AS DECIMAL(19,4)) AS service_total
  FROM apartment a LEFT JOIN spend ON spend.apartment_no = a.apartment_no)
SELECT building_id, apartment_no, service_total,
       CAST(rank() OVER (PARTITION BY building_id ORDER BY service_total DESC) AS INTEGER) AS building_rank
FROM tot
