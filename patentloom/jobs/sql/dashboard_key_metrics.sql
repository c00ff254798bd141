SELECT (SELECT count(*) FROM patents) AS total_patents,
       (SELECT count(*) FROM inventors) AS total_inventors,
       (SELECT count(*) FROM companies) AS total_companies,
       (SELECT count(*) FROM standings WHERE entity = 'country' AND position <= 10) AS countries,
       (SELECT max(year) FROM yearly) AS latest_year,
       (SELECT coalesce(growth_rate, 0) FROM yearly ORDER BY year DESC LIMIT 1) AS growth_rate
