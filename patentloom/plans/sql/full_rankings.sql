SELECT entity, label, patent_count, rank, 100 * patent_count / total AS percentage FROM standings
