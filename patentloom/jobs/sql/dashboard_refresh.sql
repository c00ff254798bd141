WITH listed AS (SELECT * FROM standings WHERE position <= 10)
SELECT 'trend' AS panel, year::VARCHAR AS label, patent_count::DOUBLE AS value FROM yearly
UNION ALL SELECT 'cumulative', year::VARCHAR, cumulative FROM yearly
UNION ALL SELECT 'growth', year::VARCHAR, growth_rate FROM yearly
UNION ALL SELECT 'inventors', label, patent_count FROM listed WHERE entity = 'inventor'
UNION ALL SELECT 'companies', label, patent_count FROM listed WHERE entity = 'company'
UNION ALL SELECT 'countries', label, patent_count FROM listed WHERE entity = 'country'
UNION ALL
SELECT entity || '_donut', 'top', sum(patent_count) FILTER (position <= 5)
FROM listed WHERE entity <> 'country' GROUP BY entity
UNION ALL
SELECT entity || '_donut', 'rest', coalesce(sum(patent_count) FILTER (position > 5), 0)
FROM listed WHERE entity <> 'country' GROUP BY entity
UNION ALL
SELECT 'sunburst', 'Countries', sum(patent_count)
FROM listed WHERE entity = 'country' GROUP BY entity
UNION ALL
SELECT 'concentration', label,
       100 * sum(patent_count) OVER (ORDER BY position DESC) / sum(patent_count) OVER ()
FROM listed WHERE entity = 'inventor'
