"""Batch jobs that read inputs, run operators and models, and write the results."""
