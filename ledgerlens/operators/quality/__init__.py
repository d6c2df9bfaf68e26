"""Data quality checks for a stored ledger: key violations, duplicate transfers and stale labels."""
