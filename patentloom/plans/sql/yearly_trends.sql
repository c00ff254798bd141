SELECT year, patent_count FROM yearly WHERE year <= 2025
