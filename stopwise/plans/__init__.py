"""Pipelines composed from operators. Each stage is built on first use and then reused."""
