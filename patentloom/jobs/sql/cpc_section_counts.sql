SELECT cpc_section, count(*) AS count FROM raw_cpc WHERE cpc_section IS NOT NULL GROUP BY ALL
