SELECT *
FROM (
    SELECT 'bronze.crm_cust_info.cst_key', cst_key FROM crm_cust_info
    UNION ALL SELECT 'bronze.erp_px_cat_g1v2.cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze.erp_px_cat_g1v2.subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze.erp_px_cat_g1v2.maintenance', maintenance FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver.crm_cust_info.cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'silver.crm_cust_info.cst_firstname', cst_firstname FROM silver_customers
    UNION ALL SELECT 'silver.crm_cust_info.cst_lastname', cst_lastname FROM silver_customers
    UNION ALL SELECT 'silver.crm_prd_info.prd_nm', prd_nm FROM silver_products
) AS cells(target, value)
WHERE regexp_matches(value, '^ +[^ ]')
