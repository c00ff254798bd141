WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY cpc_subclass) AS n
    FROM (SELECT DISTINCT patent_id, cpc_subclass FROM raw_cpc)
    WHERE patent_id IS NOT NULL AND cpc_subclass IS NOT NULL
)
SELECT a.cpc_subclass AS subclass_a, b.cpc_subclass AS subclass_b, count(*) AS patent_count,
       count(*) * (SELECT count(DISTINCT patent_id) FROM codes) / (a.n * b.n) AS lift
FROM codes a JOIN codes b USING (patent_id)
WHERE a.cpc_subclass < b.cpc_subclass
GROUP BY a.cpc_subclass, b.cpc_subclass, a.n, b.n
