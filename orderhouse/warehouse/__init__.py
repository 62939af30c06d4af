"""Warehouse storage and the jobs that write to it."""
