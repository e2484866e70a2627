SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze.crm_cust_info.cst_id', cst_id FROM crm_cust_info
    UNION ALL SELECT 'silver.crm_cust_info.cst_id', cst_id FROM silver_customers
    UNION ALL SELECT 'silver.crm_prd_info.prd_id', prd_id FROM silver_products
) AS cells(target, key_value)
GROUP BY ALL
HAVING count(key_value) <> 1
