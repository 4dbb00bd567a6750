"""Batch jobs that combine operators and commit their results to a store."""
