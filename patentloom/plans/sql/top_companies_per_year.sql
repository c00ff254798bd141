WITH placed AS (
    SELECT year, name, count(DISTINCT patent_id) AS patent_count,
           row_number() OVER (PARTITION BY year ORDER BY patent_count DESC, name DESC)::INT
               AS position
    FROM patent_relationships JOIN patents USING (patent_id) JOIN companies USING (company_id)
    GROUP BY year, name
)
SELECT this.year, this.position, this.name, this.patent_count, earlier.position AS previous_position
FROM placed this
LEFT JOIN placed earlier ON earlier.name = this.name AND earlier.year = this.year - 1
WHERE this.position <= 10 AND this.year BETWEEN 2001 AND 2025
