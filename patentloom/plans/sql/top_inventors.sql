SELECT label AS name, patent_count FROM standings WHERE entity = 'inventor' AND position <= 10
