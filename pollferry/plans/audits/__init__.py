"""Migration audits covering output size, dropped records and source data quality."""
