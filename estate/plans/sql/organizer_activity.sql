-- Organizing residents with events organized, total attendance and distinct people reached.
WITH p AS (SELECT DISTINCT person_id, person_name FROM person),
a AS (
  SELECT DISTINCT person_id, event_id FROM event_attendee
  WHERE person_id IN (SELECT person_id FROM person) AND event_id IN (SELECT event_id FROM community_event)),
e AS (SELECT e.event_id, e.organizer_id, p.person_name FROM community_event e JOIN p ON p.person_id = e.organizer_id),
org AS (SELECT organizer_id, person_name, count(*) AS events_organized FROM e GROUP BY 1, 2),
reach AS (
  SELECT e.organizer_id, count(*) AS total_attendance, count(DISTINCT a.person_id) AS distinct_attendees
  FROM a JOIN e ON e.event_id = a.event_id GROUP BY 1)
SELECT org.organizer_id, org.person_name AS organizer_name, org.events_organized,
       coalesce(reach.total_attendance, 0) AS total_attendance,
       coalesce(reach.distinct_attendees, 0) AS distinct_attendees
FROM org LEFT JOIN reach ON reach.organizer_id = org.organizer_id
