SELECT label AS name, patent_count, row_number() OVER ascending AS position,
       100 * sum(patent_count) OVER ascending / sum(patent_count) OVER () AS cumulative_percent
FROM label_counts
WHERE entity = 'inventor'
WINDOW ascending AS (ORDER BY patent_count, label)
