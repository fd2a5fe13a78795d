"""Idempotent batch jobs that read from files or a database and write output tables."""
