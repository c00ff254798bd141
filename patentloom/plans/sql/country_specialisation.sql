SELECT *,
       (patent_count / sum(patent_count) OVER (PARTITION BY country))
       / (sum(patent_count) OVER (PARTITION BY wipo_field_title) / sum(patent_count) OVER ())
           AS specialisation
FROM (
    SELECT country, wipo_field_title, count(DISTINCT patent_id) AS patent_count
    FROM inventor_links JOIN inventors USING (inventor_id) JOIN raw_wipo USING (patent_id)
    WHERE country <> 'Unknown' AND wipo_field_title IS NOT NULL
    GROUP BY ALL
)
