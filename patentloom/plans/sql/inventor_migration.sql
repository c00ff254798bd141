WITH days AS (
    SELECT inventor_id, any_value(country) AS to_country,
           lag(to_country) OVER (PARTITION BY inventor_id ORDER BY granted) AS from_country
    FROM raw_inventors JOIN places USING (location_id) JOIN first_patents USING (patent_id)
    WHERE inventor_id IS NOT NULL AND granted IS NOT NULL AND country <> 'Unknown'
    GROUP BY inventor_id, granted
    HAVING count(DISTINCT country) = 1
)
SELECT from_country, to_country, count(*) AS moves, count(DISTINCT inventor_id) AS inventors
FROM days
WHERE from_country <> to_country
GROUP BY ALL
