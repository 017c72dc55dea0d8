-- Load rules as of 2025-01-01, as common table expressions: for each table t, d_t holds its distinct
-- rows with _copies, v_t adds _bad (rejected by its own rules or by a non-null reference matching no
-- accepted parent row, so rejections cascade), and a_t holds the accepted rows.
ct AS ({{check_contract}}),
d_building AS (SELECT *, count(*) AS _copies FROM building GROUP BY ALL),
k_building AS (SELECT building_id FROM d_building WHERE building_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_building AS (SELECT d.*, (d.building_id IS NULL
      OR d.building_name IS NULL
      OR coalesce(length(d.building_name) > 255, false)
      OR EXISTS (SELECT 1 FROM k_building k WHERE k.building_id = d.building_id)) AS _bad FROM d_building d),
a_building AS (SELECT * FROM v_building WHERE NOT _bad),
d_contractor AS (SELECT *, count(*) AS _copies FROM contractor GROUP BY ALL),
k_contractor AS (SELECT contractor_id FROM d_contractor WHERE contractor_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_contractor AS (SELECT d.*, (d.contractor_id IS NULL
      OR coalesce(length(d.contractor_id) > 60, false)
      OR EXISTS (SELECT 1 FROM k_contractor k WHERE k.contractor_id = d.contractor_id)) AS _bad FROM d_contractor d),
a_contractor AS (SELECT * FROM v_contractor WHERE NOT _bad),
d_activity AS (SELECT *, count(*) AS _copies FROM activity GROUP BY ALL),
k_activity AS (SELECT activity_id FROM d_activity WHERE activity_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_activity AS (SELECT d.*, (d.activity_id IS NULL
      OR d.activity_name IS NULL
      OR coalesce(length(d.activity_id) > 20, false)
      OR coalesce(length(d.activity_name) > 60, false)
      OR EXISTS (SELECT 1 FROM k_activity k WHERE k.activity_id = d.activity_id)) AS _bad FROM d_activity d),
a_activity AS (SELECT * FROM v_activity WHERE NOT _bad),
d_apartment AS (SELECT *, count(*) AS _copies FROM apartment GROUP BY ALL),
k_apartment AS (SELECT apartment_no FROM d_apartment WHERE apartment_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_apartment AS (SELECT d.*, (d.apartment_no IS NULL
      OR d.building_id IS NULL
      OR coalesce(length(d.apartment_no) > 12, false)
      OR EXISTS (SELECT 1 FROM k_apartment k WHERE k.apartment_no = d.apartment_no)
      OR (d.building_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_building p WHERE p.building_id = d.building_id))) AS _bad FROM d_apartment d),
a_apartment AS (SELECT * FROM v_apartment WHERE NOT _bad),
d_service AS (SELECT *, count(*) AS _copies FROM service GROUP BY ALL),
k_service AS (SELECT service_id FROM d_service WHERE service_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_service AS (SELECT d.*, (d.service_id IS NULL
      OR d.service_name IS NULL
      OR d.cost IS NULL
      OR d.contractor_id IS NULL
      OR coalesce(length(d.service_id) > 20, false)
      OR coalesce(length(d.service_name) > 40, false)
      OR coalesce(length(d.contractor_id) > 60, false)
      OR EXISTS (SELECT 1 FROM k_service k WHERE k.service_id = d.service_id)
      OR (d.contractor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_contractor p WHERE p.contractor_id = d.contractor_id))) AS _bad FROM d_service d),
a_service AS (SELECT * FROM v_service WHERE NOT _bad),
d_recreation_room AS (SELECT *, count(*) AS _copies FROM recreation_room GROUP BY ALL),
k_recreation_room AS (SELECT room_no FROM d_recreation_room WHERE room_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_recreation_room AS (SELECT d.*, (d.room_no IS NULL
      OR d.start_time IS NULL
      OR d.end_time IS NULL
      OR d.occupancy IS NULL
      OR d.activity_id IS NULL
      OR d.building_id IS NULL
      OR coalesce(length(d.room_no) > 12, false)
      OR coalesce(length(d.activity_id) > 20, false)
      OR coalesce(d.start_time IS NOT NULL AND NOT regexp_full_match(d.start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
      OR coalesce(d.end_time IS NOT NULL AND NOT regexp_full_match(d.end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
      OR EXISTS (SELECT 1 FROM k_recreation_room k WHERE k.room_no = d.room_no)
      OR (d.activity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_activity p WHERE p.activity_id = d.activity_id))
      OR (d.building_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_building p WHERE p.building_id = d.building_id))) AS _bad FROM d_recreation_room d),
a_recreation_room AS (SELECT * FROM v_recreation_room WHERE NOT _bad),
d_parking AS (SELECT *, count(*) AS _copies FROM parking GROUP BY ALL),
k_parking AS (SELECT lot_id FROM d_parking WHERE lot_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_parking AS (SELECT d.*, (d.lot_id IS NULL
      OR d.parking_type IS NULL
      OR d.apartment_no IS NULL
      OR coalesce(length(d.lot_id) > 12, false)
      OR coalesce(length(d.apartment_no) > 12, false)
      OR EXISTS (SELECT 1 FROM k_parking k WHERE k.lot_id = d.lot_id)
      OR (d.apartment_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_apartment p WHERE p.apartment_no = d.apartment_no))) AS _bad FROM d_parking d),
a_parking AS (SELECT * FROM v_parking WHERE NOT _bad),
d_monthly_bill AS (SELECT *, count(*) AS _copies FROM monthly_bill GROUP BY ALL),
k_monthly_bill AS (SELECT bill_id FROM d_monthly_bill WHERE bill_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_monthly_bill AS (SELECT d.*, (d.bill_id IS NULL
      OR d.bill_date IS NULL
      OR d.apartment_no IS NULL
      OR d.service_id IS NULL
      OR d.submitted_at IS NULL
      OR coalesce(length(d.apartment_no) > 12, false)
      OR coalesce(length(d.service_id) > 20, false)
      OR EXISTS (SELECT 1 FROM k_monthly_bill k WHERE k.bill_id = d.bill_id)
      OR EXISTS (SELECT 1 FROM ct WHERE ct.bill_id = d.bill_id AND ct.service_id = d.service_id)
      OR (d.apartment_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_apartment p WHERE p.apartment_no = d.apartment_no))
      OR (d.service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_service p WHERE p.service_id = d.service_id))) AS _bad FROM d_monthly_bill d),
a_monthly_bill AS (SELECT * FROM v_monthly_bill WHERE NOT _bad),
d_person AS (SELECT *, count(*) AS _copies FROM person GROUP BY ALL),
k_person AS (SELECT person_id FROM d_person WHERE person_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
o_person AS (SELECT d.*, (d.person_id IS NULL
      OR d.ssn IS NULL
      OR d.person_name IS NULL
      OR d.apartment_no IS NULL
      OR coalesce(length(d.ssn) > 11, false)
      OR coalesce(length(d.person_name) > 255, false)
      OR coalesce(length(d.phone) > 12, false)
      OR coalesce(length(d.apartment_no) > 12, false)
      OR EXISTS (SELECT 1 FROM k_person k WHERE k.person_id = d.person_id)
      OR coalesce(d.phone IS NULL OR NOT regexp_full_match(d.phone, '[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}'), false)
      OR (d.apartment_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_apartment p WHERE p.apartment_no = d.apartment_no))) AS _own FROM d_person d),
h_person AS (SELECT ssn, min(person_id) AS _holder FROM o_person WHERE NOT _own GROUP BY ssn),
v_person AS (SELECT o.*, o._own OR coalesce(o.person_id > (SELECT h._holder FROM h_person h WHERE h.ssn = o.ssn), false) AS _bad FROM o_person o),
a_person AS (SELECT * FROM v_person WHERE NOT _bad),
d_community_event AS (SELECT *, count(*) AS _copies FROM community_event GROUP BY ALL),
k_community_event AS (SELECT event_id FROM d_community_event WHERE event_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_community_event AS (SELECT d.*, (d.event_id IS NULL
      OR d.event_name IS NULL
      OR d.location IS NULL
      OR d.event_date IS NULL
      OR d.event_time IS NULL
      OR d.organizer_id IS NULL
      OR coalesce(length(d.event_id) > 12, false)
      OR coalesce(length(d.event_name) > 40, false)
      OR coalesce(length(d.location) > 60, false)
      OR coalesce(d.event_time IS NOT NULL AND NOT regexp_full_match(d.event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
      OR EXISTS (SELECT 1 FROM k_community_event k WHERE k.event_id = d.event_id)
      OR (d.organizer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_person p WHERE p.person_id = d.organizer_id))) AS _bad FROM d_community_event d),
a_community_event AS (SELECT * FROM v_community_event WHERE NOT _bad),
d_guest AS (SELECT *, count(*) AS _copies FROM guest GROUP BY ALL),
k_guest AS (SELECT guest_id FROM d_guest WHERE guest_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_guest AS (SELECT d.*, (d.guest_id IS NULL
      OR d.person_id IS NULL
      OR EXISTS (SELECT 1 FROM k_guest k WHERE k.guest_id = d.guest_id)
      OR (d.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_person p WHERE p.person_id = d.person_id))) AS _bad FROM d_guest d),
a_guest AS (SELECT * FROM v_guest WHERE NOT _bad),
d_event_attendee AS (SELECT *, count(*) AS _copies FROM event_attendee GROUP BY ALL),
k_event_attendee AS (SELECT person_id, event_id FROM d_event_attendee WHERE person_id IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
v_event_attendee AS (SELECT d.*, (d.person_id IS NULL
      OR d.event_id IS NULL
      OR coalesce(length(d.event_id) > 12, false)
      OR EXISTS (SELECT 1 FROM k_event_attendee k WHERE k.person_id = d.person_id AND k.event_id = d.event_id)
      OR (d.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_person p WHERE p.person_id = d.person_id))
      OR (d.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_community_event p WHERE p.event_id = d.event_id))) AS _bad FROM d_event_attendee d),
a_event_attendee AS (SELECT * FROM v_event_attendee WHERE NOT _bad)
