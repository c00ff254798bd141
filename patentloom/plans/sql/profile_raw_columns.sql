WITH cells AS (
    SELECT 'raw_patents' AS table_name, column_name, value
    FROM raw_patents UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'raw_inventors', column_name, value
    FROM raw_inventors UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'raw_assignees', column_name, value
    FROM raw_assignees UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'raw_locations', column_name, value
    FROM raw_locations UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'raw_cpc', * FROM raw_cpc UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_wipo', * FROM raw_wipo UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_') AND column_name <> 'line_no'
GROUP BY ALL
