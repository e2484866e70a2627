SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze.erp_cust_az12.bdate' AS target, bdate FROM erp_cust_az12
    UNION ALL SELECT 'silver.erp_cust_az12.bdate', bdate FROM silver_demographics
)
WHERE bdate NOT BETWEEN DATE '1925-01-01' AND DATE '2025-01-01'
GROUP BY ALL
