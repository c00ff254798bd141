"""The four-table data model (patents, inventors, companies, relationships) and cleaning rules."""
