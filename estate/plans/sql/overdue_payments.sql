-- Apartments with bills due before 2025-01-01 that payments booked before then do not cover.
WITH dates AS (SELECT DATE '2025-01-01' AS as_of, 30 AS days),
{{parts/overdue}}
SELECT * FROM overdue
