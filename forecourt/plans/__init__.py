"""Batch jobs that read tables, apply operators and publish the results to a table store."""
