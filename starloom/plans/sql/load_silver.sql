WITH stored(load_order, table_name, rows_loaded, filled) AS (
    SELECT 1, 'crm_cust_info', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_customers)
    UNION ALL
    SELECT 2, 'crm_prd_info', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_products)
    UNION ALL
    SELECT 3, 'crm_sales_details', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_sales)
    UNION ALL
    SELECT 4, 'erp_cust_az12', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_demographics)
    UNION ALL
    SELECT 5, 'erp_loc_a101', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_locations)
    UNION ALL
    SELECT 6, 'erp_px_cat_g1v2', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_categories)
)
SELECT
    load_order,
    table_name,
    row_count AS rows_read,
    rows_loaded,
    (rows_loaded * len(filled) - list_sum(filled))::BIGINT AS null_cells,
    if(rows_loaded > 0, TIMESTAMP '2025-01-01', NULL) AS dwh_create_date
FROM stored
JOIN raw_row_counts USING (table_name)
