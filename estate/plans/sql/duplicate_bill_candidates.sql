-- Apartment, service and month holding two or more distinct bills.
WITH b AS (
  SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill
  WHERE bill_date IS NOT NULL AND apartment_no IS NOT NULL AND service_id IS NOT NULL)
SELECT apartment_no, service_id, CAST(date_trunc('month', bill_date) AS DATE) AS bill_month, count(*) AS bills,
       list_sort(list(bill_id)) AS bill_ids
FROM b GROUP BY 1, 2, 3 HAVING count(*) >= 2
