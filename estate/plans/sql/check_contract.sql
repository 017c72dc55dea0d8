-- Bills whose service has no running contract as of 2025-01-01, with the first reason.
WITH b AS (SELECT DISTINCT bill_id, service_id FROM monthly_bill),
r AS (
  SELECT b.bill_id, b.service_id,
    CASE WHEN s.service_id IS NULL THEN 'unknown_service'
         WHEN c.contractor_id IS NULL THEN 'unknown_contractor'
         WHEN c.contract_end IS NULL THEN 'no_end_date'
         WHEN c.contract_end <= DATE '2025-01-01' THEN 'expired' END AS reason
  FROM b LEFT JOIN service s ON s.service_id = b.service_id
  LEFT JOIN contractor c ON c.contractor_id = s.contractor_id)
SELECT * FROM r WHERE reason IS NOT NULL
