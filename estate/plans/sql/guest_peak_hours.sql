-- Guest visits by ISO weekday (1 = Monday) and hour of day.
SELECT CAST(isodow(visited_at) AS INTEGER) AS weekday, CAST(hour(visited_at) AS INTEGER) AS hour,
       count(DISTINCT guest_id) AS visits
FROM guest WHERE visited_at IS NOT NULL GROUP BY 1, 2
