WITH holders AS (
    SELECT wipo_field_title, company_id, count(DISTINCT patent_id) AS x,
           x / sum(x) OVER (PARTITION BY wipo_field_title) AS share,
           row_number() OVER (PARTITION BY wipo_field_title ORDER BY x DESC, company_id DESC)
               AS place
    FROM company_links JOIN raw_wipo USING (patent_id)
    WHERE wipo_field_title IS NOT NULL
    GROUP BY wipo_field_title, company_id
)
SELECT wipo_field_title, count(*) AS company_count, sum(x)::BIGINT AS holdings,
       arg_min(company_id, place) AS leader_id, sum(share) FILTER (place <= 5) AS top_five_share,
       sum(share * share) AS concentration
FROM holders
GROUP BY wipo_field_title
