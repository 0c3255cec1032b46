"""Structured Streaming versions of the reports and the line upsert."""
