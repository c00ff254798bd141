WITH ordered AS (SELECT * FROM standings WHERE entity = 'country')
SELECT top_n, label AS country, patent_count,
       100 * patent_count / sum(patent_count) OVER (PARTITION BY top_n) AS percentage,
       (SELECT max(patent_count) FROM ordered) AS max_count,
       (SELECT count(*) FROM ordered) AS countries
FROM ordered JOIN (VALUES (15), (20), (30)) t(top_n) ON position <= top_n
