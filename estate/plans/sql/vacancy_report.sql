-- Per building: apartments with and without registered residents.
WITH a AS (
  SELECT ap.building_id, ap.apartment_no,
         CASE WHEN ap.apartment_no IN (SELECT apartment_no FROM person WHERE apartment_no IS NOT NULL) THEN 1 ELSE 0 END AS occ
  FROM apartment ap),
per AS (SELECT building_id, count(*) AS apartments, sum(occ) AS occupied FROM a GROUP BY 1)
SELECT b.building_id, coalesce(per.apartments, 0) AS apartments, CAST(coalesce(per.occupied, 0) AS BIGINT) AS occupied,
       CAST(coalesce(per.apartments, 0) - coalesce(per.occupied, 0) AS BIGINT) AS vacant,
       CASE WHEN coalesce(per.apartments, 0) > 0
            THEN (per.apartments - per.occupied) / CAST(per.apartments AS DOUBLE) END AS vacancy_rate
FROM building b LEFT JOIN per ON per.building_id = b.building_id
