"""Weekly quote report, data quality checks and demand analysis."""
