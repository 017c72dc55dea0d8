-- Each resident's phone flagged 1 when exactly ddd-ddd-dddd with a first digit 1-9.
SELECT DISTINCT person_id, phone,
       CAST(CASE WHEN regexp_full_match(coalesce(phone, ''), '[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}') THEN 1 ELSE 0 END AS INTEGER) AS phone_ok
FROM person
