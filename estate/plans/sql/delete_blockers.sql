-- Services costing 300 or more that bills still reference.
SELECT m.service_id, 'monthly_bill' AS child_table, count(DISTINCT b.bill_id) AS ref_count
FROM (SELECT DISTINCT service_id FROM service WHERE cost >= 300) m JOIN monthly_bill b ON b.service_id = m.service_id
GROUP BY 1
