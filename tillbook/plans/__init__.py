"""Batch jobs: each reads stored tables, runs several operators and publishes its results."""
