SELECT label AS country, patent_count FROM standings WHERE entity = 'country' AND position <= 10
