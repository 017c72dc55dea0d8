-- Each counted bill with the apartment's running spend in (bill_date, bill_id) order.
WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill WHERE bill_date IS NOT NULL),
c AS (
  SELECT b.apartment_no, b.bill_id, b.bill_date, s.cost
  FROM b JOIN service s ON s.service_id = b.service_id JOIN apartment a ON a.apartment_no = b.apartment_no)
SELECT apartment_no, bill_id, bill_date, cost AS amount,
       CAST(coalesce(sum(cost) OVER (PARTITION BY apartment_no ORDER BY bill_date, bill_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(19,4)) AS running_total
FROM c
