SELECT line_no, file_name,
       CASE WHEN header IS NULL THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) > len(header) THEN 'surplus_fields' END AS reason,
       line_text
FROM data_lines
WHERE line_text <> '' AND reason IS NOT NULL
