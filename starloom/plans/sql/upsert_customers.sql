WITH final AS (
    SELECT DISTINCT ON (cst_id) * EXCLUDE (delivered_at, tie_place)
    FROM clean_customer_records
    ORDER BY cst_create_date DESC NULLS LAST, delivered_at DESC NULLS LAST, tie_place
)
SELECT
    final.*,
    CASE
        WHEN initial.cst_id IS NULL THEN 'inserted'
        WHEN final IS DISTINCT FROM initial THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM final
LEFT JOIN silver_customers AS initial ON initial.cst_id = final.cst_id
