"""Input readers for Parquet tables, spreadsheet export lines and folders of CSV files."""
