-- Room capacity and scheduled hours per building and activity.
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN CAST(substr(start_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(start_time, 4, 2) AS INTEGER) * 60
          + CAST(substr(start_time, 7, 2) AS INTEGER) END AS s,
    CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN CAST(substr(end_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(end_time, 4, 2) AS INTEGER) * 60
          + CAST(substr(end_time, 7, 2) AS INTEGER) END AS e
  FROM recreation_room)
SELECT r.building_id, r.activity_id, a.activity_name, count(*) AS rooms,
       CAST(coalesce(sum(r.occupancy), 0) AS BIGINT) AS total_occupancy,
       coalesce(sum(CASE WHEN r.e > r.s THEN (r.e - r.s) / 3600.0 END), 0.0)::DOUBLE AS slot_hours
FROM r LEFT JOIN activity a ON a.activity_id = r.activity_id
GROUP BY 1, 2, 3
