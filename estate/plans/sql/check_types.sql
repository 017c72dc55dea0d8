-- Text over its declared length (in code points) and unreadable HH:mm:ss times.
SELECT DISTINCT * FROM (
  SELECT 'building' AS table_name, CAST(building_id AS VARCHAR) AS row_key, 'building_name' AS column_name, 'length' AS rule FROM building WHERE length(building_name) > 255
  UNION ALL SELECT 'apartment', apartment_no, 'apartment_no', 'length' FROM apartment WHERE length(apartment_no) > 12
  UNION ALL SELECT 'parking', lot_id, 'lot_id', 'length' FROM parking WHERE length(lot_id) > 12
  UNION ALL SELECT 'parking', lot_id, 'apartment_no', 'length' FROM parking WHERE length(apartment_no) > 12
  UNION ALL SELECT 'contractor', contractor_id, 'contractor_id', 'length' FROM contractor WHERE length(contractor_id) > 60
  UNION ALL SELECT 'service', service_id, 'service_id', 'length' FROM service WHERE length(service_id) > 20
  UNION ALL SELECT 'service', service_id, 'service_name', 'length' FROM service WHERE length(service_name) > 40
  UNION ALL SELECT 'service', service_id, 'contractor_id', 'length' FROM service WHERE length(contractor_id) > 60
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'apartment_no', 'length' FROM monthly_bill WHERE length(apartment_no) > 12
  UNION ALL SELECT 'monthly_bill', CAST(bill_id AS VARCHAR), 'service_id', 'length' FROM monthly_bill WHERE length(service_id) > 20
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'ssn', 'length' FROM person WHERE length(ssn) > 11
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'person_name', 'length' FROM person WHERE length(person_name) > 255
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'phone', 'length' FROM person WHERE length(phone) > 12
  UNION ALL SELECT 'person', CAST(person_id AS VARCHAR), 'apartment_no', 'length' FROM person WHERE length(apartment_no) > 12
  UNION ALL SELECT 'community_event', event_id, 'event_id', 'length' FROM community_event WHERE length(event_id) > 12
  UNION ALL SELECT 'community_event', event_id, 'event_name', 'length' FROM community_event WHERE length(event_name) > 40
  UNION ALL SELECT 'community_event', event_id, 'location', 'length' FROM community_event WHERE length(location) > 60
  UNION ALL SELECT 'community_event', event_id, 'event_time', 'time' FROM community_event
            WHERE event_time IS NOT NULL AND NOT regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  UNION ALL SELECT 'event_attendee', concat_ws('|', person_id, event_id), 'event_id', 'length' FROM event_attendee WHERE length(event_id) > 12
  UNION ALL SELECT 'activity', activity_id, 'activity_id', 'length' FROM activity WHERE length(activity_id) > 20
  UNION ALL SELECT 'activity', activity_id, 'activity_name', 'length' FROM activity WHERE length(activity_name) > 60
  UNION ALL SELECT 'recreation_room', room_no, 'room_no', 'length' FROM recreation_room WHERE length(room_no) > 12
  UNION ALL SELECT 'recreation_room', room_no, 'activity_id', 'length' FROM recreation_room WHERE length(activity_id) > 20
  UNION ALL SELECT 'recreation_room', room_no, 'start_time', 'time' FROM recreation_room
            WHERE start_time IS NOT NULL AND NOT regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  UNION ALL SELECT 'recreation_room', room_no, 'end_time', 'time' FROM recreation_room
            WHERE end_time IS NOT NULL AND NOT regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
