SELECT wipo_field_title, count(*) AS patent_count
FROM raw_wipo
WHERE wipo_field_title IS NOT NULL
GROUP BY ALL
ORDER BY patent_count DESC, wipo_field_title DESC
LIMIT 10
