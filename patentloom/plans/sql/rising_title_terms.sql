SELECT lower(word) AS term,
       count(DISTINCT patent_id) FILTER (year >= 2021) AS recent_count,
       count(DISTINCT patent_id) FILTER (year <= 2020) AS earlier_count,
       ((recent_count + 1) / (SELECT count(*) + 1 FROM patents WHERE year BETWEEN 2021 AND 2025))
       / ((earlier_count + 1) / (SELECT count(*) + 1 FROM patents WHERE year BETWEEN 2016 AND 2020))
           AS trend
FROM (
    SELECT patent_id, year(granted) AS year,
           unnest(regexp_extract_all(patent_title, '[A-Za-z]{3,}')) AS word
    FROM first_patents WHERE year(granted) BETWEEN 2016 AND 2025
)
GROUP BY term
