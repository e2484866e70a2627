SELECT version.*, category.* EXCLUDE (id)
FROM silver_products AS version
LEFT JOIN silver_categories AS category ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
