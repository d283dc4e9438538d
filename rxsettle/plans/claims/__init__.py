"""Location transitions, history, audits and statistics for stored claims."""
