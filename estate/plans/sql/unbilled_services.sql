-- Services no bill uses (exact match).
SELECT service_id, service_name, contractor_id, cost FROM service
WHERE service_id NOT IN (SELECT service_id FROM monthly_bill WHERE service_id IS NOT NULL)
