-- Bulk load summary as of 2025-01-01: per table, input rows, accepted, rejected and repeated rows.
-- Exact copies count once; every other row is accepted or rejected.
WITH {{parts/load_rules}}
SELECT 'building' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_building
UNION ALL SELECT 'contractor' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_contractor
UNION ALL SELECT 'activity' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_activity
UNION ALL SELECT 'apartment' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_apartment
UNION ALL SELECT 'service' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_service
UNION ALL SELECT 'recreation_room' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_recreation_room
UNION ALL SELECT 'parking' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_parking
UNION ALL SELECT 'monthly_bill' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_monthly_bill
UNION ALL SELECT 'person' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_person
UNION ALL SELECT 'community_event' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_community_event
UNION ALL SELECT 'guest' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_guest
UNION ALL SELECT 'event_attendee' AS table_name, CAST(coalesce(sum(_copies), 0) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT _bad) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE _bad) AS BIGINT) AS rejected,
       CAST(coalesce(sum(_copies - 1), 0) AS BIGINT) AS repeated FROM v_event_attendee
