WITH records AS (
    SELECT *,
           fields[list_position(header, 'patent_id')] AS patent_id,
           fields[list_position(header, 'patent_date')] AS patent_date,
           coalesce(list_position(header, 'patent_title'), list_position(header, 'title'))
               AS title_at
    FROM loadable_lines
    WHERE starts_with(file_name, 'patent_')
)
SELECT patent_id,
       CASE WHEN title_at IS NULL THEN 'Patent ' || patent_id
            ELSE coalesce(fields[title_at], 'Unknown') END AS title,
       'Abstract available' AS abstract,
       CASE WHEN regexp_full_match(patent_date, '\d{4}-\d\d-\d\d') AND patent_date >= '0001'
            THEN try_cast(patent_date AS DATE)::VARCHAR END AS filing_date,
       CASE WHEN list_position(header, 'patent_date') IS NULL THEN 2020
            ELSE coalesce(year(filing_date::DATE), 0) END::INT AS year
FROM records
WHERE patent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
