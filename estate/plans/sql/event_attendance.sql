-- Each attendance of a resident with a known apartment, at an event with a known organizer.
WITH a AS (SELECT DISTINCT person_id, event_id FROM event_attendee),
p AS (SELECT DISTINCT person_id, person_name, apartment_no FROM person)
SELECT a.person_id, p.person_name AS attendee_name, p.apartment_no, e.event_name, e.event_date, e.location,
       o.person_name AS organizer_name
FROM a
JOIN p ON p.person_id = a.person_id
JOIN apartment ap ON ap.apartment_no = p.apartment_no
JOIN community_event e ON e.event_id = a.event_id
JOIN p o ON o.person_id = e.organizer_id
