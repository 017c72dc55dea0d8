-- Residents connected through identical phones or SSNs, by reachability over shared values.
WITH RECURSIVE p AS (SELECT DISTINCT person_id, phone, ssn FROM person),
links AS (
  SELECT a.person_id AS src, b.person_id AS dst FROM p a JOIN p b ON a.phone = b.phone AND a.person_id <> b.person_id
  UNION
  SELECT a.person_id, b.person_id FROM p a JOIN p b ON a.ssn = b.ssn AND a.person_id <> b.person_id),
walk(node, origin) AS (
  SELECT src, src FROM links
  UNION
  SELECT l.dst, w.origin FROM walk w JOIN links l ON l.src = w.node),
comp AS (SELECT node, min(origin) AS cluster_id FROM walk GROUP BY node)
SELECT node AS person_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
