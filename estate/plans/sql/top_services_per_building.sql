-- Each building's three most used services, ties kept.
WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill),
u AS (
  SELECT a.building_id, b.service_id, count(*) AS times_used
  FROM b JOIN apartment a ON a.apartment_no = b.apartment_no JOIN service s ON s.service_id = b.service_id
  GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY building_id ORDER BY times_used DESC) AS INTEGER) AS building_rank FROM u)
SELECT building_id, service_id, times_used, building_rank FROM r WHERE building_rank <= 3
