SELECT regexp_replace(regexp_replace(patent_date, '\d', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS patent_count,
       count(*) FILTER (patent_id IN (
           SELECT patent_id FROM raw_patents
           WHERE try_cast(patent_date AS DATE)::VARCHAR = patent_date AND length(patent_date) = 10
       )) AS recoverable,
       min(patent_date) AS example
FROM first_patents
WHERE granted IS NULL
GROUP BY shape
