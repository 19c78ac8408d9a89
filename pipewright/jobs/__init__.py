"""Reported jobs: each function takes (spark, data_dir) and returns its result table."""
