WITH deciding AS (
    SELECT * FROM notices WHERE issued_at <= TIMESTAMP '2026-07-15 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT patent_id, title, 'Abstract available' AS abstract, filing_date,
       coalesce(year(filing_date::DATE), 0)::INT AS year
FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT * FROM patents WHERE patent_id NOT IN (SELECT patent_id FROM deciding)
