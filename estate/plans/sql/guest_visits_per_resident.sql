-- Per resident: visits received, first and last visit time.
WITH p AS (SELECT DISTINCT person_id FROM person),
g AS (
  SELECT person_id, count(DISTINCT guest_id) AS visits, min(visited_at) AS first_visit, max(visited_at) AS last_visit
  FROM guest GROUP BY 1)
SELECT p.person_id, coalesce(g.visits, 0) AS visits, g.first_visit, g.last_visit
FROM p LEFT JOIN g ON g.person_id = p.person_id
