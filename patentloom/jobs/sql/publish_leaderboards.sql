SELECT CASE entity WHEN 'inventor' THEN 'top_inventors' WHEN 'company' THEN 'top_companies'
                   ELSE 'country_trends' END AS report,
       position, label, patent_count
FROM standings WHERE position <= 10
