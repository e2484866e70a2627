-- Every customer record with an id, of the snapshot and the later deliveries, cleaned. A low tie_place wins a tie.
SELECT
    cst_id,
    cst_key,
    trim(r.cst_firstname, ' ') AS cst_firstname,
    trim(r.cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(r.cst_material_status, ' '))], 'n/a')
        AS cst_material_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date,
    delivered_at,
    dense_rank() OVER (
        PARTITION BY cst_id
        ORDER BY r.cst_key NULLS FIRST, r.cst_firstname NULLS FIRST, r.cst_lastname NULLS FIRST,
            r.cst_material_status NULLS FIRST, r.cst_gndr NULLS FIRST
    ) AS tie_place
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_increments) AS r
WHERE cst_id IS NOT NULL
