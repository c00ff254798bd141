SELECT 'clean_patents' AS file_name, * RENAME (patent_id AS id) FROM patents
UNION ALL BY NAME
SELECT 'clean_inventors' AS file_name, * RENAME (inventor_id AS id) FROM inventors
UNION ALL BY NAME
SELECT 'clean_companies' AS file_name, * RENAME (company_id AS id) FROM companies
