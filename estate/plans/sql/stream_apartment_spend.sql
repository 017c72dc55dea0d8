-- Per-apartment totals once every bill has arrived, for apartments named by at least one bill.
SELECT DISTINCT t.apartment_no, t.service_total FROM ({{apartment_service_total}}) t
WHERE t.apartment_no IN (SELECT apartment_no FROM monthly_bill WHERE apartment_no IS NOT NULL)
