WITH RECURSIVE labels(inventor_id, component_id) USING KEY (inventor_id) AS (
    SELECT inventor_id, inventor_id FROM inventors
    UNION ALL
    SELECT b.inventor_id, min(sender.component_id)
    FROM labels sender
    JOIN inventor_links a ON a.inventor_id = sender.inventor_id
    JOIN inventor_links b ON b.patent_id = a.patent_id
    JOIN recurring.labels known ON known.inventor_id = b.inventor_id
    WHERE sender.component_id < known.component_id
    GROUP BY b.inventor_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
