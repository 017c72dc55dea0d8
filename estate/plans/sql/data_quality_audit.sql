-- Violations per table, rule and column: counts of the rows each check reports, as of 2025-01-01.
WITH nn AS ({{check_not_null}}),
ty AS ({{check_types}}),
fk AS ({{check_foreign_keys}}),
pk AS ({{check_primary_key}}),
ph AS ({{check_phone}}),
ct AS ({{check_contract}}),
-- equal SSN texts give equal tokens, so a shared token is a shared text
p AS (SELECT DISTINCT person_id, ssn FROM person WHERE ssn IS NOT NULL),
us AS (SELECT person_id FROM p WHERE person_id > (SELECT min(q.person_id) FROM p q WHERE q.ssn = p.ssn)),
-- each table's primary key columns joined by '|'
keys(table_name, column_name) AS (VALUES
  ('building', 'building_id'), ('apartment', 'apartment_no'), ('parking', 'lot_id'),
  ('contractor', 'contractor_id'), ('service', 'service_id'), ('monthly_bill', 'bill_id'),
  ('person', 'person_id'), ('community_event', 'event_id'), ('event_attendee', 'person_id|event_id'),
  ('guest', 'guest_id'), ('activity', 'activity_id'), ('recreation_room', 'room_no')),
counts AS (
  SELECT table_name, 'not_null' AS rule, column_name, count(*) AS violations FROM nn GROUP BY 1, 2, 3
  UNION ALL SELECT table_name, rule, column_name, count(*) FROM ty GROUP BY 1, 2, 3
  UNION ALL SELECT table_name, 'foreign_key', column_name, count(*) FROM fk GROUP BY 1, 2, 3
  UNION ALL SELECT pk.table_name, 'primary_key', keys.column_name, sum(pk.row_count - 1)
            FROM pk JOIN keys ON keys.table_name = pk.table_name GROUP BY 1, 2, 3
  UNION ALL SELECT 'person', 'phone', 'phone', count(*) FROM ph
  UNION ALL SELECT 'monthly_bill', 'contract', 'service_id', count(*) FROM ct
  UNION ALL SELECT 'person', 'unique_ssn', 'ssn', count(*) FROM us)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM counts WHERE violations > 0
