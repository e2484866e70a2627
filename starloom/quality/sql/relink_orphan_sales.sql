WITH flagged AS (
    SELECT
        sls_ord_num, sls_prd_key, sls_cust_id,
        sls_cust_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM crm_cust_info WHERE cst_id = sls_cust_id
        ) AS missing_customer,
        sls_prd_key IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM crm_prd_info WHERE upper(rtrim(prd_key[7:], ' ')) = upper(rtrim(sls_prd_key, ' '))
        ) AS missing_product
    FROM crm_sales_details
), traced AS (
    SELECT
        *,
        (
            SELECT min(delivered_at) FROM crm_cust_increments WHERE missing_customer AND cst_id = sls_cust_id
        ) AS customer_found_at,
        (
            SELECT min(delivered_at)
            FROM crm_prd_increments
            WHERE missing_product AND upper(rtrim(prd_key[7:], ' ')) = upper(rtrim(sls_prd_key, ' '))
        ) AS product_found_at
    FROM flagged
    WHERE missing_customer OR missing_product
)
SELECT
    *,
    NOT (missing_customer AND customer_found_at IS NULL OR missing_product AND product_found_at IS NULL) AS resolved
FROM traced
