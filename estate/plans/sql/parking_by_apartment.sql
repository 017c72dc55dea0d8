-- Each apartment's parking lots by kind.
SELECT a.apartment_no,
       count(CASE WHEN p.parking_type THEN 1 END) AS lots_true,
       count(CASE WHEN NOT p.parking_type THEN 1 END) AS lots_false,
       count(CASE WHEN p.parking_type IS NOT NULL THEN 1 END) AS lots_total
FROM apartment a LEFT JOIN parking p ON p.apartment_no = a.apartment_no
GROUP BY 1
