-- Residents connected through pairs of people sharing at least two events.
WITH RECURSIVE a AS (
  SELECT DISTINCT person_id, event_id FROM event_attendee
  WHERE person_id IN (SELECT person_id FROM person) AND event_id IN (SELECT event_id FROM community_event)),
links AS (
  SELECT x.person_id AS src, y.person_id AS dst FROM a x JOIN a y ON x.event_id = y.event_id AND x.person_id <> y.person_id
  GROUP BY 1, 2 HAVING count(*) >= 2),
walk(node, origin) AS (
  SELECT src, src FROM links
  UNION
  SELECT l.dst, w.origin FROM walk w JOIN links l ON l.src = w.node),
comp AS (SELECT node, min(origin) AS community_id FROM walk GROUP BY node)
SELECT node AS person_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size FROM comp
