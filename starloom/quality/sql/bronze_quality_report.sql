SELECT check_name, table_name, row_count AS rows_checked, findings, findings = 0 AS passed
FROM (
    SELECT 'check_primary_key', 'crm_cust_info', count(*) FROM check_primary_key WHERE target ^@ 'bronze'
    UNION ALL SELECT 'check_untrimmed', 'crm_cust_info', count(*) FROM check_untrimmed WHERE target ^@ 'bronze.crm'
    UNION ALL SELECT 'check_untrimmed', 'erp_px_cat_g1v2', count(*) FROM check_untrimmed WHERE target ^@ 'bronze.erp'
    UNION ALL SELECT 'check_int_date', 'crm_sales_details', count(*) FROM check_int_date
    UNION ALL SELECT 'preview_repair', 'crm_sales_details', count(*) FROM preview_repair
    UNION ALL
    SELECT 'check_unmatched_keys', 'erp_cust_az12', count(*)
    FROM check_unmatched_keys WHERE table_name = 'erp_cust_az12'
    UNION ALL
    SELECT 'check_unmatched_keys', 'erp_loc_a101', count(*) FROM check_unmatched_keys WHERE table_name = 'erp_loc_a101'
    UNION ALL SELECT 'check_date_range', 'erp_cust_az12', count(*) FROM check_date_range WHERE target ^@ 'bronze'
    UNION ALL
    SELECT 'check_hidden_characters', 'erp_loc_a101', count(*)
    FROM check_hidden_characters WHERE target ^@ 'bronze.erp_loc'
    UNION ALL
    SELECT 'check_hidden_characters', 'erp_px_cat_g1v2', count(*)
    FROM check_hidden_characters WHERE target ^@ 'bronze.erp_px'
) AS results(check_name, table_name, findings)
JOIN raw_row_counts USING (table_name)
