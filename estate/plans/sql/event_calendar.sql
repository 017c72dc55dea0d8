-- Per month of events: events held, attendances and distinct attendees.
WITH e AS (SELECT event_id, CAST(date_trunc('month', event_date) AS DATE) AS event_month FROM community_event),
a AS (
  SELECT DISTINCT person_id, event_id FROM event_attendee
  WHERE person_id IN (SELECT person_id FROM person) AND event_id IN (SELECT event_id FROM community_event)),
held AS (SELECT event_month, count(*) AS events FROM e GROUP BY 1),
att AS (
  SELECT e.event_month, count(*) AS attendances, count(DISTINCT a.person_id) AS distinct_attendees
  FROM a JOIN e ON e.event_id = a.event_id GROUP BY 1)
SELECT held.event_month, held.events, coalesce(att.attendances, 0) AS attendances,
       coalesce(att.distinct_attendees, 0) AS distinct_attendees
FROM held LEFT JOIN att ON att.event_month = held.event_month
