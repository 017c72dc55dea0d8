-- Keys held by two or more rows, with the number of distinct whole rows among them.
WITH k AS (
  SELECT 'building' AS table_name, CAST(building_id AS VARCHAR) AS row_key, c FROM (SELECT *, count(*) AS c FROM building GROUP BY ALL) WHERE building_id IS NOT NULL
  UNION ALL SELECT 'apartment', apartment_no, c FROM (SELECT *, count(*) AS c FROM apartment GROUP BY ALL) WHERE apartment_no IS NOT NULL
  UNION ALL SELECT 'parking', lot_id, c FROM (SELECT *, count(*) AS c FROM parking GROUP BY ALL) WHERE lot_id IS NOT NULL
  UNION ALL SELECT 'contractor', contractor_id, c FROM (SELECT *, count(*) AS c FROM contractor GROUP BY ALL) WHERE contractor_id IS NOT NULL
  UNION ALL SELECT 'service', service_id, c FROM (SELECT *, count(*) AS c FROM service GROUP BY ALL) WHERE service_id IS NOT NULL
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), c FROM (SELECT *, count(*) AS c FROM monthly_bill GROUP BY ALL) WHERE bill_id IS NOT NULL
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), c FROM (SELECT *, count(*) AS c FROM person GROUP BY ALL) WHERE person_id IS NOT NULL
  UNION ALL SELECT 'community_event', event_id, c FROM (SELECT *, count(*) AS c FROM community_event GROUP BY ALL) WHERE event_id IS NOT NULL
  UNION ALL SELECT 'event_attendee', concat_ws('|', person_id, event_id), c FROM (SELECT *, count(*) AS c FROM event_attendee GROUP BY ALL)
            WHERE person_id IS NOT NULL AND event_id IS NOT NULL
  UNION ALL SELECT 'guest', CAST(guest_id AS VARCHAR), c FROM (SELECT *, count(*) AS c FROM guest GROUP BY ALL) WHERE guest_id IS NOT NULL
  UNION ALL SELECT 'activity', activity_id, c FROM (SELECT *, count(*) AS c FROM activity GROUP BY ALL) WHERE activity_id IS NOT NULL
  UNION ALL SELECT 'recreation_room', room_no, c FROM (SELECT *, count(*) AS c FROM recreation_room GROUP BY ALL) WHERE room_no IS NOT NULL)
SELECT table_name, row_key, sum(c) AS row_count, count(*) AS distinct_rows FROM k GROUP BY 1, 2 HAVING sum(c) > 1
