-- The list holds the spellings that the ERP uses for the countries that it knows.
SELECT cid, cntry, coalesce(label, cntry, 'n/a') AS country
FROM erp_loc_a101
LEFT JOIN (
    VALUES
        ('AUSTRALIA', 'Australia'),
        ('CANADA', 'Canada'),
        ('FRANCE', 'France'),
        ('DE', 'Germany'),
        ('GERMANY', 'Germany'),
        ('UNITED KINGDOM', 'United Kingdom'),
        ('US', 'United States'),
        ('USA', 'United States'),
        ('UNITED STATES', 'United States'),
        ('', 'n/a')
) AS countries(code, label) ON code = upper(trim(translate(cntry, e'\r\n', ''), ' '))
