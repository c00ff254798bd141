SELECT line_no, patent_id, inventor_id, location_id, coalesce(country, 'Unknown') AS country
FROM raw_inventors LEFT JOIN places USING (location_id)
