SELECT inventor_id, patent_id, granted AS moved_on,
       lag(company_id) OVER (PARTITION BY inventor_id ORDER BY granted, patent_id)
           AS from_company_id,
       company_id AS to_company_id
FROM patent_relationships JOIN first_patents USING (patent_id)
WHERE granted IS NOT NULL
  AND patent_id IN (SELECT patent_id FROM company_links GROUP BY patent_id HAVING count(*) = 1)
QUALIFY from_company_id <> to_company_id
