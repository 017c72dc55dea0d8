-- Notices for residents with a valid phone: their events in the 30 days from 2025-10-01, and overdue bills of their apartment.
WITH dates AS (SELECT DATE '2025-10-01' AS as_of, 30 AS days),
{{parts/overdue}},
resident AS (
  SELECT DISTINCT person_id, phone, apartment_no FROM person WHERE regexp_full_match(phone, '[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}')
)
SELECT DISTINCT r.person_id, 'event' AS kind, e.event_id AS subject, r.phone, e.event_date AS due_date
FROM resident r JOIN event_attendee a ON a.person_id = r.person_id JOIN community_event e ON e.event_id = a.event_id
WHERE e.event_date BETWEEN (SELECT as_of FROM dates) AND (SELECT as_of + days FROM dates)
UNION ALL
SELECT r.person_id, 'overdue', o.apartment_no, r.phone, o.oldest_due FROM resident r JOIN overdue o ON o.apartment_no = r.apartment_no
