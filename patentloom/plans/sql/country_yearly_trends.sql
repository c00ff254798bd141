SELECT *, sum(patent_count) OVER series::BIGINT AS cumulative,
       100 * (patent_count / lag(patent_count) OVER series - 1) AS growth_rate
FROM (
    SELECT country, year, count(DISTINCT patent_id) AS patent_count
    FROM patent_relationships JOIN patents USING (patent_id) JOIN inventors USING (inventor_id)
    WHERE year BETWEEN 2001 AND 2025 AND country <> 'Unknown'
    GROUP BY country, year
)
WINDOW series AS (PARTITION BY country ORDER BY year)
