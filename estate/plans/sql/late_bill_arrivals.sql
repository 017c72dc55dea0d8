-- Bills arriving 30 days or more after their bill date.
SELECT DISTINCT bill_id, bill_date, submitted_at, CAST(CAST(submitted_at AS DATE) - bill_date AS INTEGER) AS days_late
FROM monthly_bill
WHERE bill_date IS NOT NULL AND CAST(submitted_at AS DATE) - bill_date >= 30
