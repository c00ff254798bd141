SELECT i.country AS inventor_country, seat.country AS owner_country,
       count(DISTINCT patent_id) AS patent_count,
       100 * patent_count / sum(patent_count) OVER (PARTITION BY i.country) AS percentage
FROM inventor_links
JOIN inventors i USING (inventor_id)
JOIN raw_assignees USING (patent_id)
JOIN places seat USING (location_id)
WHERE assignee_id IS NOT NULL AND i.country <> 'Unknown' AND seat.country <> 'Unknown'
GROUP BY i.country, seat.country
