"""Data quality checks on source sheets and reports: typos, unparseable values, unattributed rows and duplicates."""
