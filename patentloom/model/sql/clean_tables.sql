-- The clean tables, and the steps that several statements share, in terms of the raw tables.
WITH RECURSIVE
first_patents AS (
    SELECT *,
           CASE WHEN regexp_full_match(patent_date, '\d{4}-\d\d-\d\d') AND patent_date >= '0001'
                THEN try_cast(patent_date AS DATE) END AS granted
    FROM raw_patents
    WHERE patent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
),
patents AS (
    SELECT patent_id, coalesce(patent_title, 'Unknown') AS title, 'Abstract available' AS abstract,
           granted::VARCHAR AS filing_date, coalesce(year(granted), 0)::INT AS year
    FROM first_patents
),
places AS (
    SELECT location_id, disambig_city AS city, disambig_country AS country
    FROM raw_locations
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
),
inventors AS (
    SELECT inventor_id,
           regexp_replace(
               concat(disambig_inventor_name_first, ' ', disambig_inventor_name_last),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name,
           coalesce(country, 'Unknown') AS country
    FROM raw_inventors LEFT JOIN places USING (location_id)
    WHERE inventor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1
),
companies AS (
    SELECT assignee_id AS company_id, coalesce(raw_assignee_organization, 'Unknown') AS name
    FROM raw_assignees
    WHERE assignee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) = 1
),
inventor_links AS (
    SELECT DISTINCT patent_id, inventor_id FROM raw_inventors
    WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL
),
company_links AS (
    SELECT DISTINCT patent_id, assignee_id AS company_id FROM raw_assignees
    WHERE patent_id IS NOT NULL AND assignee_id IS NOT NULL
),
patent_relationships AS (
    SELECT patent_id, inventor_id, company_id
    FROM inventor_links JOIN company_links USING (patent_id)
),
label_counts AS (
    SELECT 'inventor' AS entity, name AS label, count(DISTINCT patent_id) AS patent_count
    FROM patent_relationships JOIN inventors USING (inventor_id) GROUP BY name
    UNION ALL
    SELECT 'company', name, count(DISTINCT patent_id)
    FROM patent_relationships JOIN companies USING (company_id) GROUP BY name
    UNION ALL
    SELECT 'country', country, count(DISTINCT patent_id)
    FROM patent_relationships JOIN inventors USING (inventor_id)
    WHERE country <> 'Unknown' GROUP BY country
),
standings AS (
    SELECT *,
           row_number() OVER (PARTITION BY entity ORDER BY patent_count DESC, label DESC)::INT
               AS position,
           rank() OVER (PARTITION BY entity ORDER BY patent_count DESC)::INT AS rank,
           sum(patent_count) OVER (PARTITION BY entity)::BIGINT AS total
    FROM label_counts
),
yearly AS (
    SELECT year, count(*) AS patent_count,
           sum(count(*)) OVER (ORDER BY year)::BIGINT AS cumulative,
           100 * (count(*) / lag(count(*)) OVER (ORDER BY year) - 1) AS growth_rate
    FROM patents WHERE year > 2000 GROUP BY year
),
notices AS (
    SELECT DISTINCT patent_id, update_id, issued_at,
           change_type IS NOT DISTINCT FROM 'withdraw' AS withdrawn,
           CASE WHEN NOT withdrawn THEN coalesce(patent_title, 'Unknown') END AS title,
           CASE WHEN NOT withdrawn AND regexp_full_match(patent_date, '\d{4}-\d\d-\d\d')
                     AND patent_date >= '0001'
                THEN try_cast(patent_date AS DATE)::VARCHAR END AS filing_date
    FROM patent_updates
    WHERE patent_id IS NOT NULL AND issued_at IS NOT NULL
),
last_notices AS (
    SELECT * FROM notices
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY issued_at DESC, update_id DESC) = 1
),
updated_patents AS (
    SELECT patent_id, title, 'Abstract available' AS abstract, filing_date,
           coalesce(year(filing_date::DATE), 0)::INT AS year, update_id AS last_update_id
    FROM last_notices WHERE NOT withdrawn
    UNION ALL
    SELECT *, NULL FROM patents WHERE patent_id NOT IN (SELECT patent_id FROM last_notices)
),
split_lines AS (
    -- A line is well quoted if its fields, each with the tab before it, make up the whole line.
    SELECT line_no, file_name, line_text,
           CASE WHEN line_text <> '' AND array_to_string(tokens, '') = chr(9) || line_text THEN
               list_transform(tokens, lambda t: nullif(
                   CASE WHEN t[2] = '"' THEN replace(t[3:-2], '""', '"') ELSE t[2:] END, ''))
           END AS fields
    FROM (
        SELECT *,
               regexp_extract_all(chr(9) || line_text, '\t("([^"]|"")*"|[^"\t][^\t]*|)') AS tokens
        FROM delivery_lines
    )
),
data_lines AS (
    SELECT *, first_value(fields) OVER file_order AS header
    FROM split_lines
    WINDOW file_order AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file_order > 1
),
loadable_lines AS (
    SELECT * FROM data_lines WHERE len(fields) <= len(header)
)
