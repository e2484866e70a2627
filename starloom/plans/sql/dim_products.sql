SELECT
    row_number() OVER (
        ORDER BY start_date NULLS FIRST, upper(rtrim(product_number, ' ')) NULLS FIRST, product_id NULLS FIRST,
            product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
            sub_category NULLS FIRST, maintenance NULLS FIRST, product_cost, product_line
    ) AS product_key,
    *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM enrich_products
    WHERE prd_end_dt IS NULL
) AS members(
    product_id, product_number, product_name, category_id, category, sub_category, maintenance, product_cost,
    product_line, start_date
)
