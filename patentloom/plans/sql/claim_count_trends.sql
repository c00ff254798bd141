SELECT year(granted)::INT AS year, coalesce(patent_type, 'Unknown') AS patent_type,
       count(*) AS patent_count, count(*) - count(claims) AS uncounted,
       avg(claims) AS mean_claims, median(claims) AS median_claims, max(claims) AS max_claims
FROM (
    SELECT *, CASE WHEN regexp_full_match(num_claims, '\d{1,4}') THEN num_claims::INT END AS claims
    FROM first_patents
    WHERE year(granted) BETWEEN 2001 AND 2025
)
GROUP BY ALL
