SELECT patent_id, title, year, coalesce(i.entries, []) AS inventors,
       coalesce(c.entries, []) AS companies, coalesce(s.entries, []) AS cpc_sections
FROM patents
LEFT JOIN (
    SELECT patent_id, list(struct_pack(inventor_id, name) ORDER BY inventor_id) AS entries
    FROM inventor_links JOIN inventors USING (inventor_id) GROUP BY patent_id
) i USING (patent_id)
LEFT JOIN (
    SELECT patent_id, list(struct_pack(company_id, name) ORDER BY company_id) AS entries
    FROM company_links JOIN companies USING (company_id) GROUP BY patent_id
) c USING (patent_id)
LEFT JOIN (
    SELECT patent_id, list(DISTINCT cpc_section ORDER BY cpc_section) AS entries
    FROM raw_cpc WHERE cpc_section IS NOT NULL GROUP BY patent_id
) s USING (patent_id)
