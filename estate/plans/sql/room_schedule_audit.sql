-- Rooms whose daily slot cannot be scheduled.
WITH r AS (
  SELECT room_no, building_id, start_time, end_time,
         regexp_full_match(coalesce(start_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           AND regexp_full_match(coalesce(end_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS readable
  FROM recreation_room)
SELECT room_no, building_id, start_time, end_time,
       CASE WHEN NOT readable THEN 'bad_time' WHEN end_time < start_time THEN 'ends_before_start'
            WHEN end_time = start_time THEN 'zero_length' END AS issue
FROM r
WHERE NOT readable OR end_time <= start_time
