SELECT label AS name, patent_count,
       round_even(10000 * patent_count / sum(patent_count) OVER (), 0) / 100 AS percentage,
       position AS rank
FROM standings WHERE entity = 'inventor' AND position <= 10
