"""The pharmacy directory and validation of claims against it."""
