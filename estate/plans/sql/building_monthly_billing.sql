-- Each building's billing per calendar month.
WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill WHERE bill_date IS NOT NULL)
SELECT a.building_id, CAST(date_trunc('month', b.bill_date) AS DATE) AS bill_month,
       count(DISTINCT b.apartment_no) AS apartments_billed, count(*) AS bills,
       CAST(coalesce(sum(s.cost), 0) AS DECIMAL(19,4)) AS amount
FROM b JOIN service s ON s.service_id = b.service_id JOIN apartment a ON a.apartment_no = b.apartment_no
GROUP BY 1, 2
