SELECT patent_id, title, i.name AS inventor_name, c.name AS company_name
FROM patent_relationships
JOIN patents USING (patent_id)
JOIN inventors i USING (inventor_id)
JOIN companies c USING (company_id)
ORDER BY ALL
LIMIT 10
