-- Each order's set of products.
SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
