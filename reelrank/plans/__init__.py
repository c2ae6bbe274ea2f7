"""End-to-end jobs: each takes (spark, folder), reads the tables and returns a DataFrame."""
