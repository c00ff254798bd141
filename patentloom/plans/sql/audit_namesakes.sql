WITH ids AS (
    SELECT 'inventor' AS entity, name AS label, count(DISTINCT patent_id) AS n
    FROM patent_relationships JOIN inventors USING (inventor_id) GROUP BY name, inventor_id
    UNION ALL
    SELECT 'company', name, count(DISTINCT patent_id)
    FROM patent_relationships JOIN companies USING (company_id) GROUP BY name, company_id
)
SELECT entity, label AS name, count(*) AS id_count, patent_count, max(n) AS largest_single_count
FROM ids JOIN label_counts USING (entity, label)
GROUP BY entity, label, patent_count
HAVING id_count > 1
