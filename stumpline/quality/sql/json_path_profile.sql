-- Every path and kind of value, found by descending one level at a time.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT stg_file_name, stg_file_row_number, json_path, text::JSON AS node
    FROM (UNPIVOT (FROM match_raw) ON meta, info, innings INTO NAME json_path VALUE text)
    WHERE json_valid(text)
    UNION ALL
    SELECT stg_file_name, stg_file_row_number,
        json_path || CASE WHEN member IS NULL THEN '[]' WHEN json_path = 'info.players' THEN '.*'
            ELSE '.' || member END,
        child
    FROM (
        SELECT * EXCLUDE (node), unnest(json_keys(node)) AS member,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
), kinds AS (
    SELECT *, CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
        ELSE 'number' END AS kind
    FROM nodes
)
SELECT json_path, kind, count(*) AS value_count,
    count(DISTINCT (stg_file_name, stg_file_row_number)) AS documents,
    count(*) FILTER (kind = 'string' AND (node ->> '$') IN ('', 'null', '\n')) AS null_tokens
FROM kinds
GROUP BY ALL
