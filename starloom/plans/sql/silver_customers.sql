SELECT DISTINCT ON (cst_id) * EXCLUDE (delivered_at, tie_place)
FROM clean_customer_records
WHERE delivered_at IS NULL
ORDER BY cst_create_date DESC NULLS LAST, tie_place
