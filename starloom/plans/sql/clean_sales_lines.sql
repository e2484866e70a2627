-- Every order line of the snapshot and the later deliveries, cleaned, with the line as delivered in "raw".
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_cust_id,
    days[1] AS sls_order_dt,
    days[2] AS sls_ship_dt,
    days[3] AS sls_due_dt,
    if(raw.sls_sales > 0 AND coalesce(raw.sls_sales = expected, true), raw.sls_sales, expected) AS sls_sales,
    sls_quantity,
    if(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price,
    delivered_at,
    raw
FROM (
    SELECT
        *,
        line AS raw,
        sls_quantity * abs(sls_price::BIGINT) AS expected,
        [
            try_strptime(if(n BETWEEN 10000000 AND 99999999, n::VARCHAR, NULL), '%Y%m%d')::DATE
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
        ] AS days
    FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_increments) AS line
)
