"""Data quality checks and audits. They report findings and never modify a table."""
