-- Per building: apartments, residents, parking lots, rooms and lifetime spend.
WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill),
spend AS (SELECT b.apartment_no, sum(s.cost) AS total FROM b JOIN service s ON s.service_id = b.service_id GROUP BY 1),
apt AS (
  SELECT a.building_id, count(*) AS apartments, sum(coalesce(spend.total, 0)) AS service_total
  FROM apartment a LEFT JOIN spend ON spend.apartment_no = a.apartment_no GROUP BY 1),
res AS (
  SELECT a.building_id, count(DISTINCT p.person_id) AS residents
  FROM person p JOIN apartment a ON a.apartment_no = p.apartment_no GROUP BY 1),
lots AS (
  SELECT a.building_id, count(*) AS parking_lots
  FROM parking l JOIN apartment a ON a.apartment_no = l.apartment_no GROUP BY 1),
rooms AS (SELECT building_id, count(*) AS rooms FROM recreation_room GROUP BY 1)
SELECT bl.building_id, bl.building_name, coalesce(apt.apartments, 0) AS apartments,
       coalesce(res.residents, 0) AS residents, coalesce(lots.parking_lots, 0) AS parking_lots,
       coalesce(rooms.rooms, 0) AS rooms, CAST(coalesce(apt.service_total, 0) AS DECIMAL(19,4)) AS service_total
FROM building bl
LEFT JOIN apt ON apt.building_id = bl.building_id LEFT JOIN res ON res.building_id = bl.building_id
LEFT JOIN lots ON lots.building_id = bl.building_id LEFT JOIN rooms ON rooms.building_id = bl.building_id
