"""Explicit schemas and readers for GPS reports, stops, the fleet and assignment changes."""
