"""Payment requests, bank feedback and the resulting payment holds."""
