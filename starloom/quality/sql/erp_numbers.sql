-- The id of every ERP row, as delivered and as conformed to the CRM.
SELECT 'erp_cust_az12' AS table_name, cid AS raw_cid, regexp_replace(cid, '^NAS', '', 'i') AS cid FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', cid, translate(cid, '-', '') FROM erp_loc_a101
