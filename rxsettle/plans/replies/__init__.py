"""Manufacturers' replies (MRA) to notices."""
