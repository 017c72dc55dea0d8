-- Open bills and how much of each the apartment's credit covers, oldest first.
WITH b AS (
  SELECT r.*, m.submitted_at
  FROM ({{reconcile_payments}}) r
  JOIN (SELECT DISTINCT bill_id, submitted_at FROM monthly_bill) m ON m.bill_id = r.bill_id
  JOIN apartment a ON a.apartment_no = r.apartment_no
),
credit AS (SELECT apartment_no, -sum(balance) AS credit FROM b WHERE balance < 0 GROUP BY 1),
due AS (
  SELECT *, sum(balance) OVER (PARTITION BY apartment_no ORDER BY submitted_at, bill_id ROWS UNBOUNDED PRECEDING) - balance AS earlier
  FROM b WHERE balance > 0
),
c AS (
  SELECT bill_id, apartment_no, balance, greatest(0, least(balance, coalesce(credit, 0) - earlier)) AS covered
  FROM due LEFT JOIN credit USING (apartment_no)
)
SELECT bill_id, apartment_no, balance, covered, balance - covered AS remaining FROM c
