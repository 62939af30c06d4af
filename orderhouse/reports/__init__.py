"""Customer value, cohort and revenue reports built from the dimension and fact tables."""
