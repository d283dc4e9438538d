"""Data sources: stored tables, landed files and their formats, queue messages and databases."""
