-- The raw categories, each with its clean maintenance flag.
SELECT *, MAP {'YES': 'Yes', 'NO': 'No'}[upper(trim(translate(maintenance, e'\r\n', ''), ' '))] AS flag
FROM erp_px_cat_g1v2
