-- Child rows whose non-null reference matches no parent key exactly.
SELECT DISTINCT * FROM (
  SELECT 'apartment' AS table_name, apartment_no AS row_key, 'building_id' AS column_name, CAST(building_id AS VARCHAR) AS value
    FROM apartment WHERE building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM building WHERE building_id IS NOT NULL)
  UNION ALL SELECT 'recreation_room', room_no, 'building_id', CAST(building_id AS VARCHAR)
    FROM recreation_room WHERE building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM building WHERE building_id IS NOT NULL)
  UNION ALL SELECT 'parking', lot_id, 'apartment_no', apartment_no
    FROM parking WHERE apartment_no IS NOT NULL AND apartment_no NOT IN (SELECT apartment_no FROM apartment WHERE apartment_no IS NOT NULL)
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'apartment_no', apartment_no
    FROM person WHERE apartment_no IS NOT NULL AND apartment_no NOT IN (SELECT apartment_no FROM apartment WHERE apartment_no IS NOT NULL)
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'apartment_no', apartment_no
    FROM monthly_bill WHERE apartment_no IS NOT NULL AND apartment_no NOT IN (SELECT apartment_no FROM apartment WHERE apartment_no IS NOT NULL)
  UNION ALL SELECT 'service', service_id, 'contractor_id', contractor_id
    FROM service WHERE contractor_id IS NOT NULL AND contractor_id NOT IN (SELECT contractor_id FROM contractor WHERE contractor_id IS NOT NULL)
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'service_id', service_id
    FROM monthly_bill WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM service WHERE service_id IS NOT NULL)
  UNION ALL SELECT 'community_event', event_id, 'organizer_id', CAST(organizer_id AS VARCHAR)
    FROM community_event WHERE organizer_id IS NOT NULL AND organizer_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'event_attendee', concat_ws('|', person_id, event_id), 'person_id', CAST(person_id AS VARCHAR)
    FROM event_attendee WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'guest', CAST(guest_id AS VARCHAR), 'person_id', CAST(person_id AS VARCHAR)
    FROM guest WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'event_attendee', concat_ws('|', person_id, event_id), 'event_id', event_id
    FROM event_attendee WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM community_event WHERE event_id IS NOT NULL)
  UNION ALL SELECT 'recreation_room', room_no, 'activity_id', activity_id
    FROM recreation_room WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM activity WHERE activity_id IS NOT NULL)
)
