-- The ten residents receiving the most guest visits, ties at the cut kept.
WITH p AS (SELECT DISTINCT person_id, person_name FROM person),
v AS (SELECT person_id, count(DISTINCT guest_id) AS visits FROM guest GROUP BY 1),
r AS (
  SELECT p.person_id, p.person_name, v.visits, CAST(rank() OVER (ORDER BY v.visits DESC) AS INTEGER) AS visit_rank
  FROM p JOIN v ON v.person_id = p.person_id)
SELECT * FROM r WHERE visit_rank <= 10
