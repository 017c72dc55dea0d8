-- References without a parent, and the only key that differs from them just by letter case or trailing spaces.
WITH used AS (
  SELECT 'parking' AS table_name, 'apartment_no' AS column_name, apartment_no AS value FROM parking
  UNION ALL SELECT 'person' AS table_name, 'apartment_no' AS column_name, apartment_no AS value FROM person
  UNION ALL SELECT 'monthly_bill' AS table_name, 'apartment_no' AS column_name, apartment_no AS value FROM monthly_bill
  UNION ALL SELECT 'monthly_bill' AS table_name, 'service_id' AS column_name, service_id AS value FROM monthly_bill
  UNION ALL SELECT 'service' AS table_name, 'contractor_id' AS column_name, contractor_id AS value FROM service
  UNION ALL SELECT 'event_attendee' AS table_name, 'event_id' AS column_name, event_id AS value FROM event_attendee
  UNION ALL SELECT 'recreation_room' AS table_name, 'activity_id' AS column_name, activity_id AS value FROM recreation_room
  UNION ALL SELECT 'room_booking' AS table_name, 'room_no' AS column_name, room_no AS value FROM room_booking
),
keys AS (
  SELECT 'apartment_no' AS column_name, apartment_no AS key FROM apartment
  UNION ALL SELECT 'service_id' AS column_name, service_id AS key FROM service
  UNION ALL SELECT 'contractor_id' AS column_name, contractor_id AS key FROM contractor
  UNION ALL SELECT 'event_id' AS column_name, event_id AS key FROM community_event
  UNION ALL SELECT 'activity_id' AS column_name, activity_id AS key FROM activity
  UNION ALL SELECT 'room_no' AS column_name, room_no AS key FROM recreation_room
),
plain AS (SELECT column_name, translate(rtrim(key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, min(key) AS key
          FROM keys GROUP BY 1, 2 HAVING count(*) = 1)
SELECT u.table_name, u.column_name, u.value, p.key AS repaired_value, count(*) AS row_count
FROM used u LEFT JOIN plain p ON p.column_name = u.column_name
 AND p.plain = translate(rtrim(u.value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE u.value IS NOT NULL AND (u.column_name, u.value) NOT IN (SELECT (column_name, key) FROM keys)
GROUP BY ALL
