WITH tables (lane, table_name) AS (VALUES
    ('batch', 'staged_batch'), ('streaming', 'staged_streaming'), ('upload', 'staged_uploads')
), fields AS (
    SELECT lane, table_name, unnest((
        SELECT list({column_name: column_name, is_text: column_type = 'VARCHAR'})
        FROM (DESCRIBE staged_batch)
    ), recursive := true)
    FROM tables
), counts AS (
    SELECT lane, column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (lane))))
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    if(is_text, coalesce(sum(n) FILTER (regexp_full_match(cell, '[ \t]*')), 0), NULL)::BIGINT
        AS blank_count,
    if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM fields LEFT JOIN counts USING (lane, column_name)
GROUP BY table_name, column_name, is_text
