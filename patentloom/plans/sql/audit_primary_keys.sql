WITH keys AS (
    SELECT 'patents' AS table_name, patent_id AS key, count(*) AS n FROM raw_patents GROUP BY 2
    UNION ALL SELECT 'inventors', inventor_id, count(*) FROM raw_inventors GROUP BY 2
    UNION ALL SELECT 'companies', assignee_id, count(*) FROM raw_assignees GROUP BY 2
    UNION ALL SELECT 'locations', location_id, count(*) FROM raw_locations GROUP BY 2
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (n > 1) AS duplicate_keys,
       row_count - null_keys - count(key) AS surplus_rows
FROM (VALUES ('patents'), ('inventors'), ('companies'), ('locations')) t(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
