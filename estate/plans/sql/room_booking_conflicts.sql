-- Pairs of distinct bookings of one known room whose times overlap.
WITH b AS (
  SELECT DISTINCT booking_id, room_no, start_at, end_at FROM room_booking
  WHERE end_at > start_at AND room_no IN (SELECT room_no FROM recreation_room)
)
SELECT x.booking_id AS booking_id_a, y.booking_id AS booking_id_b, x.room_no,
       greatest(x.start_at, y.start_at) AS overlap_start, least(x.end_at, y.end_at) AS overlap_end
FROM b x JOIN b y ON x.room_no = y.room_no AND x.booking_id < y.booking_id AND x.start_at < y.end_at AND y.start_at < x.end_at
