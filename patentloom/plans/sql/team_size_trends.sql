SELECT year, count(*) AS patent_count, avg(size) AS mean_team_size, max(size) AS largest_team,
       100 * count(*) FILTER (size = 1) / count(*) AS solo_percent,
       100 * count(*) FILTER (countries > 1) / count(*) AS international_percent
FROM (
    SELECT year, count(*) AS size, count(DISTINCT nullif(country, 'Unknown')) AS countries
    FROM inventor_links JOIN inventors USING (inventor_id) JOIN patents USING (patent_id)
    WHERE year BETWEEN 2001 AND 2025
    GROUP BY year, patent_id
)
GROUP BY year
