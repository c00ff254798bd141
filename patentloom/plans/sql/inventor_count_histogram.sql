WITH binned AS (
    SELECT min(patent_count) OVER () AS lo, max(patent_count) OVER () AS hi,
           CASE WHEN lo = hi THEN 1
                ELSE least(20, 1 + 20 * (patent_count - lo) // (hi - lo)) END::INT AS bin
    FROM label_counts WHERE entity = 'inventor'
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS lower, lo + bin * (hi - lo) / 20 AS upper,
       count(*) AS frequency
FROM binned
GROUP BY bin, lo, hi
