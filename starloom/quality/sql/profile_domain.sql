SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze.erp_px_cat_g1v2.cat+subcat+maintenance', cat, subcat, maintenance FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze.crm_cust_info.cst_material_status', cst_material_status, NULL, NULL FROM crm_cust_info
    UNION ALL SELECT 'bronze.erp_cust_az12.gen', gen, NULL, NULL FROM erp_cust_az12
    UNION ALL SELECT 'bronze.erp_loc_a101.cntry', cntry, NULL, NULL FROM erp_loc_a101
    UNION ALL
    SELECT 'silver.crm_cust_info.cst_material_status+cst_gndr', cst_material_status, cst_gndr, NULL
    FROM silver_customers
    UNION ALL SELECT 'silver.erp_cust_az12.gen', gen, NULL, NULL FROM silver_demographics
    UNION ALL SELECT 'silver.erp_loc_a101.cntry', cntry, NULL, NULL FROM silver_locations
    UNION ALL SELECT 'gold.dim_customers.gender', gender, NULL, NULL FROM dim_customers
) AS cells(target, value_1, value_2, value_3)
GROUP BY ALL
