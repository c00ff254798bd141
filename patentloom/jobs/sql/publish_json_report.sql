SELECT (SELECT count(*) FROM patents) AS total_patents,
       (SELECT count(*) FROM inventors) AS total_inventors,
       (SELECT count(*) FROM companies) AS total_companies,
       (SELECT coalesce(list(struct_pack(name := label, patent_count) ORDER BY position), [])
        FROM standings WHERE entity = 'inventor' AND position <= 10) AS top_inventors,
       (SELECT coalesce(list(struct_pack(name := label, patent_count) ORDER BY position), [])
        FROM standings WHERE entity = 'company' AND position <= 10) AS top_companies,
       (SELECT coalesce(list(struct_pack(country := label, patent_count) ORDER BY position), [])
        FROM standings WHERE entity = 'country' AND position <= 10) AS top_countries,
       (SELECT coalesce(list(struct_pack(year, patent_count) ORDER BY year), [])
        FROM yearly WHERE year <= 2025) AS yearly_trends
