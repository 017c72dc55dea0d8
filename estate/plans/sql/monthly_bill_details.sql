-- Billing details: bills of known apartment, service and contractor with the apartment's lifetime spend.
WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill),
spend AS (
  SELECT x.apartment_no, sum(s.cost) AS total
  FROM (SELECT DISTINCT bill_id, apartment_no, service_id FROM monthly_bill) x
  JOIN service s ON s.service_id = x.service_id GROUP BY x.apartment_no),
tot AS (
  SELECT a.apartment_no, CAST(coalesce(spend.total, 0) AS DECIMAL(19,4)) AS service_total
  FROM apartment a LEFT JOIN spend ON spend.apartment_no = a.apartment_no)
SELECT b.bill_id, b.bill_date, s.cost, b.apartment_no, tot.service_total AS apartment_total,
       s.service_id, s.service_name, s.contractor_id, c.contract_end
FROM b
JOIN service s ON s.service_id = b.service_id
JOIN contractor c ON c.contractor_id = s.contractor_id
JOIN tot ON tot.apartment_no = b.apartment_no
