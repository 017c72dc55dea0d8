-- Nightly refresh outputs: accepted rows per table, all rejected rows, and the rows of each report
-- rebuilt over the accepted rows only (as of 2025-01-01).
WITH {{parts/load_rules}},
r_monthly_bill_details AS ({{monthly_bill_details:a_}}),
r_highest_spending AS ({{highest_spending:a_}}),
r_service_frequency AS ({{service_frequency:a_}}),
r_event_attendance AS ({{event_attendance:a_}}),
r_apartment_service_total AS ({{apartment_service_total:a_}})
SELECT 'building' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_building
UNION ALL SELECT 'contractor' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_contractor
UNION ALL SELECT 'activity' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_activity
UNION ALL SELECT 'apartment' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_apartment
UNION ALL SELECT 'service' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_service
UNION ALL SELECT 'recreation_room' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_recreation_room
UNION ALL SELECT 'parking' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_parking
UNION ALL SELECT 'monthly_bill' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_monthly_bill
UNION ALL SELECT 'person' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_person
UNION ALL SELECT 'community_event' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_community_event
UNION ALL SELECT 'guest' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_guest
UNION ALL SELECT 'event_attendee' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM a_event_attendee
UNION ALL SELECT 'quarantine', CAST(sum(n) AS BIGINT) FROM (
  SELECT count(*) AS n FROM v_building WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_contractor WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_activity WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_apartment WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_service WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_recreation_room WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_parking WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_monthly_bill WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_person WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_community_event WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_guest WHERE _bad
  UNION ALL SELECT count(*) AS n FROM v_event_attendee WHERE _bad)
UNION ALL SELECT 'monthly_bill_details', CAST(count(*) AS BIGINT) FROM r_monthly_bill_details
UNION ALL SELECT 'highest_spending', CAST(count(*) AS BIGINT) FROM r_highest_spending
UNION ALL SELECT 'service_frequency', CAST(count(*) AS BIGINT) FROM r_service_frequency
UNION ALL SELECT 'event_attendance', CAST(count(*) AS BIGINT) FROM r_event_attendance
UNION ALL SELECT 'apartment_service_total', CAST(count(*) AS BIGINT) FROM r_apartment_service_total
