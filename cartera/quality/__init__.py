"""Data quality checks across all three business domains."""
