WITH RECURSIVE source AS (
    SELECT inventor_id FROM raw_inventors WHERE inventor_id IS NOT NULL
    GROUP BY inventor_id ORDER BY count(DISTINCT patent_id) DESC, inventor_id DESC LIMIT 1
),
reached(inventor_id, hops) USING KEY (inventor_id) AS (
    SELECT inventor_id, 0 FROM source
    UNION ALL
    SELECT DISTINCT b.inventor_id, hops + 1
    FROM reached
    JOIN inventor_links a USING (inventor_id)
    JOIN inventor_links b USING (patent_id)
    WHERE b.inventor_id NOT IN (SELECT inventor_id FROM recurring.reached)
)
SELECT inventor_id, hops FROM inventors LEFT JOIN reached USING (inventor_id)
