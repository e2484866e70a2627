SELECT *, length(rtrim(value, ' '))::INT AS value_length, length(trim(value, ' '))::INT AS trimmed_length
FROM (
    SELECT 'bronze.erp_cust_az12.gen', gen FROM erp_cust_az12
    UNION SELECT 'silver.erp_cust_az12.gen', gen FROM silver_demographics
) AS cells(target, value)
