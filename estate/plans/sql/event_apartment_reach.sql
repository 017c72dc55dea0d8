-- Per event: distinct apartments and buildings of its attendees.
WITH a AS (SELECT DISTINCT person_id, event_id FROM event_attendee WHERE event_id IN (SELECT event_id FROM community_event)),
p AS (SELECT DISTINCT person_id, apartment_no FROM person)
SELECT a.event_id, count(DISTINCT p.apartment_no) AS apartments, count(DISTINCT ap.building_id) AS buildings
FROM a JOIN p ON p.person_id = a.person_id JOIN apartment ap ON ap.apartment_no = p.apartment_no
GROUP BY 1
