-- Each service's monthly bill count against the previous calendar month.
WITH b AS (
  SELECT DISTINCT bill_id, bill_date, service_id FROM monthly_bill
  WHERE bill_date IS NOT NULL AND service_id IN (SELECT service_id FROM service)),
m AS (SELECT service_id, CAST(date_trunc('month', bill_date) AS DATE) AS bill_month, count(*) AS bills FROM b GROUP BY 1, 2)
SELECT m.service_id, m.bill_month, m.bills, coalesce(p.bills, 0) AS prev_bills, m.bills - coalesce(p.bills, 0) AS change
FROM m LEFT JOIN m p ON p.service_id = m.service_id AND p.bill_month = CAST(m.bill_month - INTERVAL 1 MONTH AS DATE)
