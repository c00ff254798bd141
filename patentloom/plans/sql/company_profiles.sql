WITH sections AS (
    SELECT company_id, cpc_section AS main_section
    FROM company_links JOIN raw_cpc USING (patent_id)
    WHERE cpc_section IS NOT NULL
    GROUP BY company_id, cpc_section
    QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY count(DISTINCT patent_id) DESC, cpc_section) = 1
)
SELECT company_id, name, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT inventor_id) AS inventor_count,
       min(year(granted))::INT AS first_year, max(year(granted))::INT AS last_year, main_section
FROM companies
LEFT JOIN sections USING (company_id)
LEFT JOIN company_links USING (company_id)
LEFT JOIN inventor_links USING (patent_id)
LEFT JOIN first_patents USING (patent_id)
GROUP BY ALL
