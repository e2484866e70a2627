SELECT * EXCLUDE (delivered_at, raw) FROM clean_sales_lines WHERE delivered_at IS NULL
