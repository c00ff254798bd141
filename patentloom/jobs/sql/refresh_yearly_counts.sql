SELECT year, count(earlier.title) AS count_before, count(*) - count(earlier.title) AS added,
       count(*) - count(later.title) AS removed, count(later.title) AS count_after
FROM patents earlier FULL JOIN updated_patents later USING (patent_id, year)
WHERE year BETWEEN 2001 AND 2025
GROUP BY year
