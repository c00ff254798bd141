SELECT country, sum(1 / team) AS fractional_count, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT patent_id) FILTER (compatriots = team) AS sole_count
FROM (
    SELECT patent_id, country, count(*) OVER (PARTITION BY patent_id) AS team,
           count(*) OVER (PARTITION BY patent_id, country) AS compatriots
    FROM inventor_links JOIN inventors USING (inventor_id)
)
GROUP BY country
