WITH quartiles AS (
    SELECT entity, quantile_cont(patent_count, 0.25) AS q1,
           quantile_cont(patent_count, 0.5) AS median,
           quantile_cont(patent_count, 0.75) AS q3
    FROM label_counts WHERE entity <> 'country' GROUP BY entity
),
fenced AS (
    SELECT *, patent_count BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM label_counts JOIN quartiles USING (entity)
)
SELECT entity, count(*) AS n, min(patent_count) AS min, q1, median, q3, max(patent_count) AS max,
       min(patent_count) FILTER (inside) AS lower_whisker,
       max(patent_count) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY entity, q1, median, q3
