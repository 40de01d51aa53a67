"""Data quality checks for registrar extracts, and audits of labels and features."""
