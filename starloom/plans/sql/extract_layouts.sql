-- The six extracts in load order, each with the names and types of its fields.
SELECT load_order, table_name, source_file, list(column_name ORDER BY column_index) AS names,
    list(data_type ORDER BY column_index) AS types
FROM (
    VALUES
        (1, 'crm_cust_info', 'source_crm/cust_info.csv'),
        (2, 'crm_prd_info', 'source_crm/prd_info.csv'),
        (3, 'crm_sales_details', 'source_crm/sales_details.csv'),
        (4, 'erp_cust_az12', 'source_erp/cust_az12.csv'),
        (5, 'erp_loc_a101', 'source_erp/loc_a101.csv'),
        (6, 'erp_px_cat_g1v2', 'source_erp/px_cat_g1v2.csv')
) AS files(load_order, table_name, source_file)
JOIN duckdb_columns() USING (table_name)
GROUP BY ALL
