overdue_bill AS (
  SELECT b.apartment_no, s.cost - coalesce((SELECT sum(amount) FROM (SELECT DISTINCT * FROM payment) p
           WHERE p.bill_id = b.bill_id AND p.paid_at < d.as_of), 0) AS balance,
         CAST(b.submitted_at AS DATE) + d.days AS due
  FROM (SELECT DISTINCT bill_id, apartment_no, service_id, submitted_at FROM monthly_bill) b
  JOIN service s ON s.service_id = b.service_id CROSS JOIN dates d
  WHERE CAST(b.submitted_at AS DATE) + d.days < d.as_of AND b.apartment_no IN (SELECT apartment_no FROM apartment)
),
overdue AS (
  SELECT apartment_no, count(*) AS overdue_bills, sum(balance) AS overdue_amount, min(due) AS oldest_due
  FROM overdue_bill WHERE balance > 0 GROUP BY apartment_no
)
