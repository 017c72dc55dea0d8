-- Bills dated after the contract end of their service's contractor.
SELECT b.bill_id, b.bill_date, b.service_id, s.contractor_id, c.contract_end,
       CAST(b.bill_date - c.contract_end AS INTEGER) AS days_after
FROM (SELECT DISTINCT bill_id, bill_date, service_id FROM monthly_bill WHERE bill_date IS NOT NULL) b
JOIN service s ON s.service_id = b.service_id
JOIN contractor c ON c.contractor_id = s.contractor_id
WHERE c.contract_end IS NOT NULL AND b.bill_date > c.contract_end
