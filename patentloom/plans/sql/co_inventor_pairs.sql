WITH seats AS (SELECT *, count(*) OVER (PARTITION BY inventor_id) AS n FROM inventor_links)
SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_patents,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM seats a JOIN seats b USING (patent_id)
WHERE a.inventor_id < b.inventor_id
GROUP BY a.inventor_id, b.inventor_id, a.n, b.n
