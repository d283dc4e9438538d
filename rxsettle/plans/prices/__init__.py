"""Negotiated prices, list prices and claim price audits."""
