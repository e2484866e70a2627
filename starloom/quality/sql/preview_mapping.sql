SELECT 'bronze.erp_loc_a101.cntry' AS target, cntry AS old_value, country AS new_value FROM standardize_country
UNION SELECT 'silver.erp_loc_a101.cntry', cntry, cntry FROM silver_locations
UNION SELECT 'bronze.erp_px_cat_g1v2.maintenance', maintenance, flag FROM category_flags
