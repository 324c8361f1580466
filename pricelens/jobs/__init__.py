"""Batch jobs that read input directories, compose operators and write the results."""
