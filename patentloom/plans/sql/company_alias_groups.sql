WITH RECURSIVE keys AS (
    SELECT DISTINCT assignee_id AS company_id,
           nullif(translate(
               regexp_replace(raw_assignee_organization, '[\x00-/:-@\[-`{-\x7f]', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS key
    FROM raw_assignees WHERE assignee_id IS NOT NULL
),
labels(company_id, group_id) USING KEY (company_id) AS (
    SELECT company_id, company_id FROM companies
    UNION ALL
    SELECT b.company_id, min(sender.group_id)
    FROM labels sender
    JOIN keys a ON a.company_id = sender.company_id
    JOIN keys b ON b.key = a.key
    JOIN recurring.labels known ON known.company_id = b.company_id
    WHERE sender.group_id < known.group_id
    GROUP BY b.company_id
),
firms AS (
    SELECT group_id, count(DISTINCT company_id) AS group_size,
           count(DISTINCT patent_id) AS group_patents
    FROM labels LEFT JOIN company_links USING (company_id)
    GROUP BY group_id
)
SELECT * FROM labels JOIN firms USING (group_id)
