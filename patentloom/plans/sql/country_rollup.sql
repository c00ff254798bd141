SELECT 'Countries' AS level, label AS country, sum(patent_count)::BIGINT AS patent_count
FROM standings
WHERE entity = 'country' AND position <= 10
GROUP BY ROLLUP (label)
HAVING count(*) > 0
