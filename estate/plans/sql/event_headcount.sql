-- Every event with its distinct known attendees.
WITH a AS (
  SELECT DISTINCT person_id, event_id FROM event_attendee
  WHERE person_id IN (SELECT person_id FROM person))
SELECT e.event_id, e.event_name, e.event_date, count(a.person_id) AS attendees
FROM community_event e LEFT JOIN a ON a.event_id = e.event_id
GROUP BY 1, 2, 3
