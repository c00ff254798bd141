SELECT line_no, field_no::INT AS field_no, file_name, header[field_no] AS column_name,
       fields[field_no] AS value
FROM (SELECT *, generate_subscripts(header, 1) AS field_no FROM loadable_lines)
