SELECT label AS name, patent_count, rank FROM standings WHERE entity = 'inventor' AND position <= 10
