WITH children AS (
    SELECT 'patent_id' AS foreign_key, patent_id AS key,
           patent_id IN (SELECT patent_id FROM raw_patents) AS found
    FROM patent_relationships
    UNION ALL
    SELECT 'inventor_id', inventor_id, inventor_id IN (SELECT inventor_id FROM raw_inventors)
    FROM patent_relationships
    UNION ALL
    SELECT 'company_id', company_id, company_id IN (SELECT assignee_id FROM raw_assignees)
    FROM patent_relationships
    UNION ALL
    SELECT 'inventor_location_id', location_id, location_id IN (SELECT location_id FROM places)
    FROM raw_inventors
    UNION ALL
    SELECT 'cpc_patent_id', patent_id, patent_id IN (SELECT patent_id FROM patents) FROM raw_cpc
    UNION ALL
    SELECT 'wipo_patent_id', patent_id, patent_id IN (SELECT patent_id FROM patents) FROM raw_wipo
)
SELECT foreign_key, count(key) AS checked_rows,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (VALUES ('patent_id'), ('inventor_id'), ('company_id'), ('inventor_location_id'),
             ('cpc_patent_id'), ('wipo_patent_id')) t(foreign_key)
LEFT JOIN children USING (foreign_key)
GROUP BY foreign_key
