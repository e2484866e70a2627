-- Rows are compared as lists of text, with each delivered field spelled as its type spells it.
WITH stored AS (
    SELECT 'crm_cust_info' AS table_name, list_value(unpack(COLUMNS(*)::VARCHAR)) AS cells FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM erp_px_cat_g1v2
), delivered AS (
    SELECT table_name, [
        CASE types[place]
            WHEN 'VARCHAR' THEN field
            WHEN 'DATE' THEN trim(field)::DATE::VARCHAR
            WHEN 'TIMESTAMP' THEN trim(field)::TIMESTAMP::VARCHAR
            ELSE field::BIGINT::VARCHAR
        END
        FOR field, place IN fields
    ] AS cells
    FROM parsed_lines
    JOIN extract_layouts USING (source_file)
    WHERE reason IS NULL
), changes AS (
    SELECT table_name, 'kept' AS fate FROM (FROM stored INTERSECT ALL FROM delivered)
    UNION ALL SELECT table_name, 'removed' FROM (FROM stored EXCEPT ALL FROM delivered)
    UNION ALL SELECT table_name, 'added' FROM (FROM delivered EXCEPT ALL FROM stored)
)
SELECT
    table_name,
    count(*) FILTER (fate = 'kept') AS rows_kept,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added
FROM extract_layouts
LEFT JOIN changes USING (table_name)
GROUP BY table_name
