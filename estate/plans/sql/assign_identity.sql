-- Dense receipt numbers from 1 for distinct bills in (submitted_at, bill_id) order.
SELECT bill_id, submitted_at, row_number() OVER (ORDER BY submitted_at, bill_id) AS receipt_no
FROM (SELECT DISTINCT bill_id, submitted_at FROM monthly_bill)
