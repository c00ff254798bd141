SELECT year, count(*) AS patent_count,
       count(*) FILTER (invented AND owned) AS with_both,
       count(*) FILTER (invented AND NOT owned) AS inventor_only,
       count(*) FILTER (NOT invented AND owned) AS company_only,
       count(*) FILTER (NOT invented AND NOT owned) AS with_neither
FROM (
    SELECT year, patent_id IN (SELECT patent_id FROM inventor_links) AS invented,
           patent_id IN (SELECT patent_id FROM company_links) AS owned
    FROM patents
)
GROUP BY year
