SELECT *, rank() OVER (PARTITION BY country ORDER BY patent_count DESC)::INT AS rank
FROM (
    SELECT location_id, city, coalesce(country, 'Unknown') AS country,
           count(DISTINCT patent_id) AS patent_count, count(DISTINCT inventor_id) AS inventor_count
    FROM raw_inventors LEFT JOIN places USING (location_id)
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
