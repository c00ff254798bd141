SELECT category, coalesce(sum(patent_count), 0)::BIGINT AS patents,
       100 * patents / sum(sum(patent_count)) OVER (PARTITION BY c.entity) AS percentage
FROM (VALUES ('Top 5 Inventors', 'inventor', true), ('All Other Inventors', 'inventor', false),
             ('Top 5 Companies', 'company', true), ('All Other Companies', 'company', false))
     c(category, entity, is_top)
LEFT JOIN standings s ON s.entity = c.entity AND (position <= 5) = is_top
GROUP BY category, c.entity
