SELECT (3 - bit_count(grouping(cpc_section, cpc_class, cpc_subclass)))::INT AS depth,
       cpc_section, cpc_class, cpc_subclass,
       count(*) AS row_count, count(DISTINCT patent_id) AS patent_count
FROM raw_cpc
WHERE cpc_section IS NOT NULL AND cpc_class IS NOT NULL AND cpc_subclass IS NOT NULL
GROUP BY ROLLUP (cpc_section, cpc_class, cpc_subclass)
