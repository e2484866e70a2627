-- Every data line of the six extracts, with its fields and the reason for rejecting it, if there is one.
WITH split AS (
    SELECT *, string_split(regexp_replace(line_text, '\r\z', ''), ',') AS fields
    FROM extract_lines
    JOIN extract_layouts USING (source_file)
    WHERE line_no <> 1 AND line_text NOT IN ('', e'\r')
), located AS (
    SELECT *, list_position([
        field = '' OR CASE types[place]
            WHEN 'VARCHAR' THEN length(field) <= 50
            WHEN 'INTEGER' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS INTEGER) IS NOT NULL
            WHEN 'BIGINT' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'DATE' THEN regexp_full_match(field, ' *\d{4}-\d\d-\d\d *')
                AND coalesce(year(try_cast(trim(field) AS DATE)), 0) > 0
            ELSE regexp_full_match(field, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                AND coalesce(year(try_cast(trim(field) AS TIMESTAMP)), 0) > 0
        END
        FOR field, place IN fields
    ], false) AS culprit
    FROM split
)
SELECT
    source_file, chunk_no, line_no,
    CASE
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN types[culprit] = 'VARCHAR' THEN 'too_long'
        WHEN culprit IS NOT NULL THEN 'bad_value'
    END AS reason,
    if(len(fields) = len(names), names[culprit], NULL) AS column_name,
    line_text,
    [nullif(field, '') FOR field IN fields] AS fields
FROM located
