"""Data quality checks that detect and explain missing, duplicate or inconsistent source and settlement data."""
