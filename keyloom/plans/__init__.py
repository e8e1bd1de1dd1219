"""Batch jobs: each reads landed topic tables from a folder and returns a DataFrame."""
