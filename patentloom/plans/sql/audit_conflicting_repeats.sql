WITH records AS (
    SELECT 'patents' AS table_name, patent_id AS id, line_no, [patent_title, patent_date] AS content
    FROM raw_patents
    UNION ALL
    SELECT 'inventors', inventor_id, line_no,
           [disambig_inventor_name_first, disambig_inventor_name_last, location_id]
    FROM raw_inventors
    UNION ALL
    SELECT 'companies', assignee_id, line_no, [raw_assignee_organization] FROM raw_assignees
    UNION ALL
    SELECT 'locations', location_id, line_no, [disambig_country] FROM raw_locations
)
SELECT table_name, id, count(*) AS row_count, count(DISTINCT content) AS variants,
       min(line_no) AS kept_line_no,
       count(*) FILTER (content IS DISTINCT FROM kept) AS differing_rows
FROM (
    SELECT *, first_value(content) OVER (PARTITION BY table_name, id ORDER BY line_no) AS kept
    FROM records WHERE id IS NOT NULL
)
GROUP BY table_name, id
HAVING variants > 1
