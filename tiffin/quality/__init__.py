"""Source data quality checks: constraint violations, late-arriving data and changed records."""
