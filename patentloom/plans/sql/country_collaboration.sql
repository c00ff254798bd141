WITH sides AS (
    SELECT DISTINCT patent_id, country FROM inventor_links JOIN inventors USING (inventor_id)
    WHERE country <> 'Unknown'
)
SELECT year, a.country AS country_a, b.country AS country_b, count(*) AS patent_count
FROM sides a JOIN sides b USING (patent_id) JOIN patents USING (patent_id)
WHERE a.country < b.country AND year BETWEEN 2001 AND 2025
GROUP BY ALL
