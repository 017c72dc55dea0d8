-- Contract status of each service as of 2025-01-01.
SELECT s.service_id, s.contractor_id, c.contract_end,
       CAST(CASE WHEN c.contract_end > DATE '2025-01-01' THEN 1 ELSE 0 END AS INTEGER) AS contract_ok
FROM service s LEFT JOIN contractor c ON c.contractor_id = s.contractor_id
