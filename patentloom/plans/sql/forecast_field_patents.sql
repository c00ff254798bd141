WITH used AS (
    SELECT DISTINCT wipo_field_title, year, patent_id FROM patents JOIN raw_wipo USING (patent_id)
    WHERE year BETWEEN 2016 AND 2025 AND wipo_field_title IS NOT NULL
),
series AS (
    SELECT wipo_field_title, year, count(patent_id) AS n
    FROM (SELECT DISTINCT wipo_field_title, unnest(range(2016, 2026)) AS year FROM used)
    LEFT JOIN used USING (wipo_field_title, year)
    GROUP BY ALL
)
SELECT wipo_field_title, sum(n)::BIGINT AS patent_count, round(regr_slope(n, year), 4) AS slope,
       round(regr_intercept(n, year - 2026), 4) AS forecast
FROM series
GROUP BY wipo_field_title
