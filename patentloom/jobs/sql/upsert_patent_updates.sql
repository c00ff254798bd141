SELECT * FROM updated_patents
