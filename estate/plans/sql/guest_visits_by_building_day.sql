-- Guest visits per building and calendar day through each host's apartment.
WITH v AS (SELECT DISTINCT guest_id, person_id, visited_at FROM guest WHERE visited_at IS NOT NULL),
p AS (SELECT DISTINCT person_id, apartment_no FROM person)
SELECT a.building_id, CAST(v.visited_at AS DATE) AS visit_date, count(DISTINCT v.guest_id) AS visits
FROM v JOIN p ON p.person_id = v.person_id JOIN apartment a ON a.apartment_no = p.apartment_no
GROUP BY 1, 2
