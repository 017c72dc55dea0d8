-- Per resident: events attended, events organized, guests hosted.
WITH p AS (SELECT DISTINCT person_id FROM person),
att AS (
  SELECT person_id, count(DISTINCT event_id) AS n FROM event_attendee
  WHERE event_id IN (SELECT event_id FROM community_event) GROUP BY 1),
org AS (SELECT organizer_id AS person_id, count(*) AS n FROM community_event GROUP BY 1),
g AS (SELECT person_id, count(DISTINCT guest_id) AS n FROM guest GROUP BY 1)
SELECT p.person_id, coalesce(att.n, 0) AS events_attended, coalesce(org.n, 0) AS events_organized,
       coalesce(g.n, 0) AS guests_hosted
FROM p LEFT JOIN att ON att.person_id = p.person_id LEFT JOIN org ON org.person_id = p.person_id
LEFT JOIN g ON g.person_id = p.person_id
