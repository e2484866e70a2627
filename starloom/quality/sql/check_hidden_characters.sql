SELECT
    *,
    length(rtrim(value, ' '))::INT AS original_length,
    length(trim(translate(value, e'\r\n', ''), ' '))::INT AS cleaned_length
FROM (
    SELECT 'bronze.erp_loc_a101.cntry', cntry FROM erp_loc_a101
    UNION SELECT 'bronze.erp_px_cat_g1v2.maintenance', maintenance FROM erp_px_cat_g1v2
) AS cells(target, value)
WHERE original_length <> cleaned_length
