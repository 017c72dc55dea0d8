-- Bills validated against apartments, services and running contracts as of 2025-01-01.
WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill),
r AS (
  SELECT b.*,
    CASE WHEN b.bill_date IS NULL OR b.apartment_no IS NULL OR b.service_id IS NULL THEN 'not_null'
         WHEN b.apartment_no NOT IN (SELECT apartment_no FROM apartment WHERE apartment_no IS NOT NULL)
           OR s.service_id IS NULL THEN 'foreign_key'
         WHEN c.contractor_id IS NULL OR c.contract_end IS NULL OR c.contract_end <= DATE '2025-01-01' THEN 'contract'
    END AS rule
  FROM b LEFT JOIN service s ON s.service_id = b.service_id
  LEFT JOIN contractor c ON c.contractor_id = s.contractor_id)
SELECT bill_id, bill_date, apartment_no, service_id, rule IS NULL AS accepted, rule FROM r
