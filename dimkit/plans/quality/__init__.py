"""Data quality checks for feeds and stored tables."""
