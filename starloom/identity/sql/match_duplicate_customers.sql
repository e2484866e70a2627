-- DuckDB's levenshtein counts bytes, so edits are found by comparing what stands before and after each position.
WITH people AS (
    SELECT DISTINCT customer_id, birthdate, lower(first_name || ' ' || last_name) AS name
    FROM dim_customers
    WHERE first_name <> '' AND last_name <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, min(a.birthdate) AS birthdate,
    (a.name <> b.name)::INT AS distance
FROM people AS a
JOIN people AS b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
WHERE list_bool_or([
    left(a.name, kept) = left(b.name, kept) AND (
        a.name[kept + 2:] IN (b.name[kept + 1:], b.name[kept + 2:]) OR a.name[kept + 1:] = b.name[kept + 2:]
    )
    FOR kept IN generate_series(0, length(a.name))
])
GROUP BY ALL
