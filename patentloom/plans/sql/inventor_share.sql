SELECT label AS name, patent_count, round(10000 * patent_count / total) / 100 AS percentage
FROM standings WHERE entity = 'inventor' AND position <= 10
