-- Residents whose phone is NULL or not exactly ddd-ddd-dddd with a first digit 1-9.
SELECT DISTINCT person_id, phone FROM person
WHERE phone IS NULL OR NOT regexp_full_match(phone, '[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}')
