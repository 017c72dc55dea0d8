-- Apartments whose tenant count is missing or differs from registered residents.
WITH r AS (SELECT apartment_no, count(DISTINCT person_id) AS residents FROM person GROUP BY 1)
SELECT a.apartment_no, a.tenant_count, coalesce(r.residents, 0) AS residents
FROM apartment a LEFT JOIN r ON r.apartment_no = a.apartment_no
WHERE a.tenant_count IS NULL OR a.tenant_count <> coalesce(r.residents, 0)
