-- The apartment table as stored.
SELECT apartment_no, building_id, tenant_count FROM apartment
