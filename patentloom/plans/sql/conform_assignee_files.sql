WITH records AS (
    SELECT *,
           fields[coalesce(list_position(header, 'assignee_id'), 1)] AS company_id,
           coalesce(
               list_position(header, 'raw_assignee_organization'),
               list_position(list_transform(header, lambda h: ends_with(h, '_organization')), true),
               2) AS name_at
    FROM loadable_lines
    WHERE starts_with(file_name, 'assignee_')
)
SELECT company_id, coalesce(fields[name_at], 'Unknown') AS name
FROM records
WHERE company_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY line_no) = 1
