-- Each clean order line paired with every current product of its number.
SELECT *
FROM silver_sales
LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
