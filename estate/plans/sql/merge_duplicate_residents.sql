-- Persons merged into the lowest person_id with their SSN, and what pointed to them.
WITH p AS (SELECT DISTINCT person_id, ssn FROM person WHERE ssn IS NOT NULL),
m AS (SELECT * FROM (SELECT person_id, min(person_id) OVER (PARTITION BY ssn) AS kept_person_id FROM p) WHERE person_id > kept_person_id)
SELECT person_id, kept_person_id,
       (SELECT count(DISTINCT event_id) FROM community_event e WHERE e.organizer_id = m.person_id) AS events,
       (SELECT count(DISTINCT event_id) FROM event_attendee a WHERE a.person_id = m.person_id) AS attendances,
       (SELECT count(DISTINCT guest_id) FROM guest g WHERE g.person_id = m.person_id) AS visits,
       (SELECT count(DISTINCT booking_id) FROM room_booking b WHERE b.person_id = m.person_id) AS bookings
FROM m
