SELECT prd_id, maintenance, flag
FROM silver_products
LEFT JOIN category_flags ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
