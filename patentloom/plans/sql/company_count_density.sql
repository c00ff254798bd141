WITH counts AS (SELECT patent_count AS v FROM label_counts WHERE entity = 'company'),
shape AS (
    SELECT min(v) AS lo, max(v) AS hi,
           coalesce(nullif(1.06 * stddev_samp(v) * pow(nullif(count(*), 0), -0.2), 0), 1) AS h
    FROM counts
),
curve AS (
    SELECT point::INT AS point, lo + (point - 1) * (hi - lo) / 49 AS x,
           avg(exp(-pow((lo + (point - 1) * (hi - lo) / 49 - v) / h, 2) / 2)
               / (h * sqrt(2 * pi()))) AS y
    FROM counts, shape, range(1, 51) t(point)
    GROUP BY ALL
)
SELECT point, x, CASE WHEN y < 1e-200 THEN 0 ELSE y END AS density FROM curve
