SELECT year, country, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT inventor_id) AS inventor_count, count(DISTINCT company_id) AS company_count
FROM patent_relationships JOIN patents USING (patent_id) JOIN inventors USING (inventor_id)
GROUP BY year, country
