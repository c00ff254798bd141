WITH records AS (
    SELECT *,
           fields[coalesce(list_position(header, 'inventor_id'), 1)] AS inventor_id,
           fields[list_position(header, 'location_id')] AS location_id,
           list_position(header, 'disambig_inventor_name_first') AS first_at,
           list_position(header, 'disambig_inventor_name_last') AS last_at
    FROM loadable_lines
    WHERE starts_with(file_name, 'inventor_')
)
SELECT inventor_id,
       CASE WHEN first_at IS NULL OR last_at IS NULL THEN 'Inventor_' || inventor_id
            ELSE regexp_replace(concat(fields[first_at], ' ', fields[last_at]),
                                '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') END AS name,
       coalesce(country, 'Unknown') AS country
FROM records LEFT JOIN places USING (location_id)
WHERE inventor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1
