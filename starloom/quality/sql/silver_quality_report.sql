SELECT check_name, table_name, rows_loaded AS rows_checked, findings, findings = 0 AS passed
FROM (
    SELECT 'check_primary_key', 'crm_cust_info', count(*) FROM check_primary_key WHERE target ^@ 'silver.crm_cust'
    UNION ALL SELECT 'check_primary_key', 'crm_prd_info', count(*)
    FROM check_primary_key WHERE target ^@ 'silver.crm_prd'
    UNION ALL SELECT 'check_untrimmed', 'crm_cust_info', count(*) FROM check_untrimmed WHERE target ^@ 'silver.crm_cust'
    UNION ALL SELECT 'check_untrimmed', 'crm_prd_info', count(*) FROM check_untrimmed WHERE target ^@ 'silver.crm_prd'
    UNION ALL SELECT 'check_non_negative', 'crm_prd_info', count(*) FROM check_non_negative
    UNION ALL SELECT 'check_date_order', 'crm_sales_details', count(*) FROM check_date_order
    UNION ALL SELECT 'check_measures', 'crm_sales_details', count(*) FROM check_measures
    UNION ALL SELECT 'check_date_range', 'erp_cust_az12', count(*) FROM check_date_range WHERE target ^@ 'silver'
) AS results(check_name, table_name, findings)
JOIN load_silver USING (table_name)
