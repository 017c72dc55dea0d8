-- Services costing 300 or more, with the bills referencing them; unreferenced ones are deleted.
WITH m AS (SELECT DISTINCT service_id FROM service WHERE cost >= 300),
n AS (SELECT service_id, count(DISTINCT bill_id) AS c FROM monthly_bill GROUP BY 1)
SELECT m.service_id, coalesce(n.c, 0) AS bill_count, coalesce(n.c, 0) = 0 AS deleted
FROM m LEFT JOIN n ON n.service_id = m.service_id
