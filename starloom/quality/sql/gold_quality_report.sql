SELECT *, findings = 0 AS passed
FROM (
    SELECT 'customer_fanout', count(*), (SELECT count(*) FROM check_join_fanout WHERE dimension = 'dim_customers')
    FROM dim_customers
    UNION ALL
    SELECT 'product_fanout', count(*), (SELECT count(*) FROM check_join_fanout WHERE dimension = 'dim_products')
    FROM dim_products
    UNION ALL SELECT 'missing_product', count(*), count(*) - count(product_key) FROM fact_sales
    UNION ALL SELECT 'missing_customer', count(*), count(*) - count(customer_key) FROM fact_sales
    UNION ALL
    SELECT 'gender_conflict', count(*), count(*) FILTER (cst_gndr || gen IN ('FemaleMale', 'MaleFemale'))
    FROM source_precedence
) AS results(check_name, rows_checked, findings)
