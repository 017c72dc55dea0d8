-- Pairs of events at one location and day starting less than two hours apart.
WITH e AS (
  SELECT event_id, location, event_date, event_time,
         CAST(substr(event_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(event_time, 4, 2) AS INTEGER) * 60
           + CAST(substr(event_time, 7, 2) AS INTEGER) AS s
  FROM community_event
  WHERE regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT a.event_id AS event_id_a, b.event_id AS event_id_b, a.location, a.event_date,
       a.event_time AS time_a, b.event_time AS time_b
FROM e a JOIN e b ON a.location = b.location AND a.event_date = b.event_date AND a.event_id < b.event_id
WHERE abs(a.s - b.s) < 7200
