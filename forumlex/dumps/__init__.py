"""Processing of raw CSV dumps stored as numbered lines. Headers and data quality vary by file."""
