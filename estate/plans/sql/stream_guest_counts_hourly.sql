-- Guest visits per host building and calendar hour once the whole log has arrived.
WITH v AS (SELECT DISTINCT guest_id, person_id, visited_at FROM guest WHERE visited_at IS NOT NULL),
p AS (SELECT DISTINCT person_id, apartment_no FROM person)
SELECT a.building_id, date_trunc('hour', v.visited_at) AS hour_start, count(DISTINCT v.guest_id) AS visits
FROM v JOIN p ON p.person_id = v.person_id JOIN apartment a ON a.apartment_no = p.apartment_no
GROUP BY 1, 2
