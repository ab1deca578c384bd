"""Batch jobs. Each takes input DataFrames and the tables it writes to."""
