-- Rows each published view returns: exactly the rows of the report it publishes.
SELECT 'apartment' AS view_name, count(*) AS row_count FROM ({{apartment_service_total}})
UNION ALL SELECT 'monthly_bill_details', count(*) FROM ({{monthly_bill_details}})
UNION ALL SELECT 'highest_spending', count(*) FROM ({{highest_spending}})
UNION ALL SELECT 'service_frequency', count(*) FROM ({{service_frequency}})
UNION ALL SELECT 'event_attendance', count(*) FROM ({{event_attendance}})
