"""Batch jobs that process DataFrames, write the results to an output folder and return reports."""
