-- Per extract: whether it came, its accepted and rejected lines, and the rejected lines of its worst chunk.
SELECT
    load_order,
    table_name,
    source_file IN (SELECT source_file FROM extract_lines) AS delivered,
    coalesce(sum(accepted), 0)::BIGINT AS accepted,
    coalesce(sum(rejected), 0)::BIGINT AS rejected,
    coalesce(max(rejected), 0) AS worst_chunk
FROM extract_layouts
LEFT JOIN (
    SELECT source_file, chunk_no, count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM parsed_lines
    GROUP BY ALL
) USING (source_file)
GROUP BY load_order, table_name, source_file
