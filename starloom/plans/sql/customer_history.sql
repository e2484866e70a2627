WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date)
        *, [cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr] AS state
    FROM clean_customer_records
    WHERE delivered_at IS NULL AND cst_create_date IS NOT NULL
    ORDER BY tie_place
), changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT
    cst_id,
    (row_number() OVER history)::INT AS version_no,
    cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr,
    cst_create_date AS valid_from,
    lead(cst_create_date) OVER history - 1 AS valid_to
FROM changes
WINDOW history AS (PARTITION BY cst_id ORDER BY cst_create_date)
