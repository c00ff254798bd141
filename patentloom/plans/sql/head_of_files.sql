SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no) AS position,
       line_no, patent_id
FROM (
    (SELECT 'raw_patents' AS source, line_no, patent_id FROM raw_patents ORDER BY 2 LIMIT 100000)
    UNION ALL
    (SELECT 'raw_inventors', line_no, patent_id FROM raw_inventors ORDER BY 2 LIMIT 100000)
    UNION ALL
    (SELECT 'raw_assignees', line_no, patent_id FROM raw_assignees ORDER BY 2 LIMIT 50000)
)
