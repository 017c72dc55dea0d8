-- One bill for 2026-01-01 for each apartment and service billed in December 2025 under a contract that still runs.
WITH due AS (
  SELECT DISTINCT b.apartment_no, b.service_id, s.cost AS total_amount
  FROM monthly_bill b JOIN apartment a ON a.apartment_no = b.apartment_no JOIN service s ON s.service_id = b.service_id
  JOIN contractor c ON c.contractor_id = s.contractor_id
  WHERE b.bill_date >= DATE '2025-12-01' AND b.bill_date < DATE '2026-01-01' AND c.contract_end > DATE '2026-01-01'
)
SELECT (SELECT coalesce(max(bill_id), 0) FROM monthly_bill) + row_number() OVER (ORDER BY apartment_no, service_id) AS bill_id,
       DATE '2026-01-01' AS bill_date, apartment_no, service_id, total_amount
FROM due
