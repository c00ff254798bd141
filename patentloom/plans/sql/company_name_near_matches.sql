WITH keys AS (
    SELECT translate(regexp_replace(name, '[\x00-/:-@\[-`{-\x7f]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key,
           min(assignee_id) AS company_id
    FROM (
        SELECT assignee_id, first(raw_assignee_organization ORDER BY line_no) AS name
        FROM raw_assignees WHERE assignee_id IS NOT NULL GROUP BY assignee_id
    )
    GROUP BY key
    HAVING length(key) >= 8
),
patterns AS (
    -- Each key with a wildcard in place of, or next to, each of its characters.
    SELECT key, company_id,
           unnest([left(key, i) || '?' || substr(key, i + 2),
                   left(key, i) || '?' || substr(key, i + 1)]) AS pattern
    FROM (SELECT *, unnest(range(length(key) + 1)) AS i FROM keys)
)
SELECT DISTINCT a.key AS key_a, b.key AS key_b,
       a.company_id AS company_id_a, b.company_id AS company_id_b
FROM patterns a JOIN patterns b USING (pattern)
WHERE a.key < b.key
