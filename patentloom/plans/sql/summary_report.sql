SELECT 'total' AS section, 'patents' AS label, count(*) AS value FROM patents
UNION ALL SELECT 'total', 'inventors', count(*) FROM inventors
UNION ALL SELECT 'total', 'companies', count(*) FROM companies
UNION ALL SELECT 'top_' || entity, label, patent_count FROM standings WHERE position = 1
UNION ALL (
    SELECT 'year', year::VARCHAR, patent_count FROM yearly WHERE year <= 2025
    ORDER BY year DESC LIMIT 5
)
