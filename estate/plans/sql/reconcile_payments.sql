-- Each distinct bill with its current amount, what complete payments cover and the balance.
WITH paid AS (
  SELECT bill_id, sum(amount) AS paid
  FROM (SELECT DISTINCT * FROM payment) WHERE paid_at IS NOT NULL AND amount IS NOT NULL GROUP BY bill_id
)
SELECT b.bill_id, b.apartment_no, s.cost AS total_amount, coalesce(p.paid, 0) AS paid, s.cost - coalesce(p.paid, 0) AS balance
FROM (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill) b
LEFT JOIN service s ON s.service_id = b.service_id LEFT JOIN paid p ON p.bill_id = b.bill_id
