-- Each bill with a price that complete payments cover, since the first payment from which on they always did.
WITH due AS (
  SELECT b.bill_id, b.apartment_no, s.cost AS total_amount, p.payment_id, p.paid_at,
         sum(p.amount) OVER (PARTITION BY b.bill_id ORDER BY p.paid_at, p.payment_id) AS so_far
  FROM (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill) b
  JOIN service s ON s.service_id = b.service_id AND s.cost > 0
  JOIN (SELECT DISTINCT * FROM payment) p ON p.bill_id = b.bill_id AND p.paid_at IS NOT NULL AND p.amount IS NOT NULL
), ahead AS (
  SELECT *, min(so_far) OVER (PARTITION BY bill_id ORDER BY paid_at, payment_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS least
  FROM due
)
SELECT bill_id, apartment_no, total_amount, min(paid_at) AS paid_off_at FROM ahead
WHERE least >= total_amount GROUP BY bill_id, apartment_no, total_amount
