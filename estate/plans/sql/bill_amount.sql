-- Each distinct bill with the current cost of its service (NULL when unknown).
SELECT b.bill_id, b.bill_date, b.apartment_no, b.service_id, s.cost AS total_amount
FROM (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill) b
LEFT JOIN service s ON s.service_id = b.service_id
