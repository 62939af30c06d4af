"""Read-only extraction of the source snapshot from files and databases, and file exports."""
