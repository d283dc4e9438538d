"""Payee bank records and their extracts for the bank."""
