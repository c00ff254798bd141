WITH credits AS (
    SELECT 'top_inventors' AS report, name AS label, patent_id
    FROM patent_relationships JOIN inventors USING (inventor_id)
    UNION
    SELECT 'top_companies', name, patent_id
    FROM patent_relationships JOIN companies USING (company_id)
    UNION
    SELECT 'country_trends', country, patent_id
    FROM patent_relationships JOIN inventors USING (inventor_id) WHERE country <> 'Unknown'
),
counts AS (
    SELECT report, label, count(*) AS count_before,
           count(*) FILTER (withdrawn IS NOT TRUE) AS count_after
    FROM credits LEFT JOIN last_notices USING (patent_id) GROUP BY report, label
),
places_in_order AS (
    SELECT *,
           row_number() OVER (PARTITION BY report ORDER BY count_before DESC, label DESC) AS earlier,
           row_number() OVER (PARTITION BY report ORDER BY count_after DESC, label DESC) AS later
    FROM counts
)
SELECT report, label, count_before, count_after,
       CASE WHEN earlier <= 10 THEN earlier::INT END AS position_before,
       CASE WHEN later <= 10 AND count_after > 0 THEN later::INT END AS position_after
FROM places_in_order
WHERE position_before IS NOT NULL OR position_after IS NOT NULL
