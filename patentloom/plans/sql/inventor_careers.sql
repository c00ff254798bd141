WITH dated AS (
    SELECT inventor_id, granted,
           granted - lag(granted) OVER (PARTITION BY inventor_id ORDER BY granted) AS gap,
           year(granted) - dense_rank() OVER (PARTITION BY inventor_id ORDER BY year(granted))
               AS run
    FROM inventor_links JOIN first_patents USING (patent_id)
    WHERE granted IS NOT NULL
)
SELECT inventor_id, count(*) AS patent_count, min(granted) AS first_date, max(granted) AS last_date,
       count(DISTINCT year(granted))::INT AS active_years, max(streak)::INT AS longest_streak,
       max(gap)::INT AS longest_gap_days
FROM dated
JOIN (SELECT inventor_id, run, count(DISTINCT year(granted)) AS streak FROM dated GROUP BY ALL)
    USING (inventor_id, run)
GROUP BY inventor_id
