WITH records AS (
    SELECT patent_id, title, filing_date, false AS withdrawn FROM patents
    UNION ALL BY NAME
    SELECT * FROM notices
),
changes AS (
    SELECT * FROM records
    QUALIFY (title, filing_date, withdrawn) IS DISTINCT FROM lag((title, filing_date, withdrawn))
        OVER (PARTITION BY patent_id ORDER BY issued_at NULLS FIRST, update_id)
)
SELECT patent_id, row_number() OVER life::INT AS version, title, filing_date, withdrawn,
       issued_at AS valid_from, lead(issued_at) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY patent_id ORDER BY issued_at NULLS FIRST, update_id)
