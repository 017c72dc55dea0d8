-- Rows leaving a required column NULL, one row per offending row and column.
SELECT DISTINCT * FROM (
  SELECT 'building' AS table_name, CAST(building_id AS VARCHAR) AS row_key, 'building_id' AS column_name FROM building WHERE building_id IS NULL
  UNION ALL SELECT 'building', CAST(building_id AS VARCHAR), 'building_name' FROM building WHERE building_name IS NULL
  UNION ALL SELECT 'apartment', apartment_no, 'apartment_no' FROM apartment WHERE apartment_no IS NULL
  UNION ALL SELECT 'apartment', apartment_no, 'building_id' FROM apartment WHERE building_id IS NULL
  UNION ALL SELECT 'parking', lot_id, 'lot_id' FROM parking WHERE lot_id IS NULL
  UNION ALL SELECT 'parking', lot_id, 'parking_type' FROM parking WHERE parking_type IS NULL
  UNION ALL SELECT 'parking', lot_id, 'apartment_no' FROM parking WHERE apartment_no IS NULL
  UNION ALL SELECT 'contractor', contractor_id, 'contractor_id' FROM contractor WHERE contractor_id IS NULL
  UNION ALL SELECT 'service', service_id, 'service_id' FROM service WHERE service_id IS NULL
  UNION ALL SELECT 'service', service_id, 'service_name' FROM service WHERE service_name IS NULL
  UNION ALL SELECT 'service', service_id, 'cost' FROM service WHERE cost IS NULL
  UNION ALL SELECT 'service', service_id, 'contractor_id' FROM service WHERE contractor_id IS NULL
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'bill_id' FROM monthly_bill WHERE bill_id IS NULL
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'bill_date' FROM monthly_bill WHERE bill_date IS NULL
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'apartment_no' FROM monthly_bill WHERE apartment_no IS NULL
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'service_id' FROM monthly_bill WHERE service_id IS NULL
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'submitted_at' FROM monthly_bill WHERE submitted_at IS NULL
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'person_id' FROM person WHERE person_id IS NULL
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'ssn' FROM person WHERE ssn IS NULL
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'person_name' FROM person WHERE person_name IS NULL
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'apartment_no' FROM person WHERE apartment_no IS NULL
  UNION ALL SELECT 'community_event', event_id, 'event_id' FROM community_event WHERE event_id IS NULL
  UNION ALL SELECT 'community_event', event_id, 'event_name' FROM community_event WHERE event_name IS NULL
  UNION ALL SELECT 'community_event', event_id, 'location' FROM community_event WHERE location IS NULL
  UNION ALL SELECT 'community_event', event_id, 'event_date' FROM community_event WHERE event_date IS NULL
  UNION ALL SELECT 'community_event', event_id, 'event_time' FROM community_event WHERE event_time IS NULL
  UNION ALL SELECT 'community_event', event_id, 'organizer_id' FROM community_event WHERE organizer_id IS NULL
  UNION ALL SELECT 'event_attendee', concat_ws('|', person_id, event_id), 'person_id' FROM event_attendee WHERE person_id IS NULL
  UNION ALL SELECT 'event_attendee', concat_ws('|', person_id, event_id), 'event_id' FROM event_attendee WHERE event_id IS NULL
  UNION ALL SELECT 'guest', CAST(guest_id AS VARCHAR), 'guest_id' FROM guest WHERE guest_id IS NULL
  UNION ALL SELECT 'guest', CAST(guest_id AS VARCHAR), 'person_id' FROM guest WHERE person_id IS NULL
  UNION ALL SELECT 'activity', activity_id, 'activity_id' FROM activity WHERE activity_id IS NULL
  UNION ALL SELECT 'activity', activity_id, 'activity_name' FROM activity WHERE activity_name IS NULL
  UNION ALL SELECT 'recreation_room', room_no, 'room_no' FROM recreation_room WHERE room_no IS NULL
  UNION ALL SELECT 'recreation_room', room_no, 'start_time' FROM recreation_room WHERE start_time IS NULL
  UNION ALL SELECT 'recreation_room', room_no, 'end_time' FROM recreation_room WHERE end_time IS NULL
  UNION ALL SELECT 'recreation_room', room_no, 'occupancy' FROM recreation_room WHERE occupancy IS NULL
  UNION ALL SELECT 'recreation_room', room_no, 'activity_id' FROM recreation_room WHERE activity_id IS NULL
  UNION ALL SELECT 'recreation_room', room_no, 'building_id' FROM recreation_room WHERE building_id IS NULL
)
