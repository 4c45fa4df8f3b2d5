"""End-to-end jobs that validate input, run operators, and write tables, models and reports."""
