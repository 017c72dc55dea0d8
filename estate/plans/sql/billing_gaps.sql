-- Months without a bill inside an apartment's regular billing of a service (billed in 3 or more months).
WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill WHERE bill_date IS NOT NULL),
c AS (SELECT DISTINCT apartment_no, service_id, CAST(date_trunc('month', bill_date) AS DATE) AS m FROM b
      WHERE apartment_no IN (SELECT apartment_no FROM apartment) AND service_id IN (SELECT service_id FROM service)),
s AS (SELECT apartment_no, service_id, min(m) AS first_m, max(m) AS last_m, count(*) AS months_billed
      FROM c GROUP BY 1, 2 HAVING count(*) >= 3),
g AS (SELECT apartment_no, service_id, months_billed,
             CAST(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM s)
SELECT g.apartment_no, g.service_id, g.missing_month, g.months_billed FROM g
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.apartment_no = g.apartment_no AND c.service_id = g.service_id
                                  AND c.m = g.missing_month)
