"""Structured Streaming jobs over arriving feed files and the audit log."""
