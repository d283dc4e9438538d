"""Claim file ingestion and reports on landed data."""
