WITH used AS (
    SELECT patent_id, year, cpc_section FROM patents JOIN raw_cpc USING (patent_id)
    WHERE year BETWEEN 2001 AND 2025 AND cpc_section IS NOT NULL
)
SELECT year, cpc_section, count(DISTINCT patent_id) AS patent_count,
       100 * patent_count / total AS percentage
FROM used
JOIN (SELECT year, count(DISTINCT patent_id) AS total FROM used GROUP BY year) USING (year)
GROUP BY year, cpc_section, total
