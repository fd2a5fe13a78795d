"""Structured Streaming jobs over the live GPS feed and files arriving in daily directories.

Every job can be stopped at any time and restarted from its directory without losing or duplicating rows.
"""
