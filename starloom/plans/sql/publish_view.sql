SELECT * EXCLUDE (product_key) FROM dim_products
