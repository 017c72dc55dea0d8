-- Services without a running contract, with the cheapest running service of the same name.
WITH s AS (
  SELECT service_id, cost, coalesce(contract_end > DATE '2025-01-01', false) AS runs,
         translate(rtrim(service_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
  FROM service LEFT JOIN contractor USING (contractor_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY cost, service_id) AS place FROM s WHERE runs AND cost >= 0)
SELECT s.service_id, s.cost, r.service_id AS replacement_id, r.cost AS replacement_cost,
       (SELECT count(DISTINCT b.apartment_no) FROM monthly_bill b JOIN apartment a ON a.apartment_no = b.apartment_no
        WHERE b.service_id = s.service_id AND b.bill_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') AS apartments
FROM s LEFT JOIN ranked r ON r.name = s.name AND r.place = 1
WHERE NOT s.runs
