"""Job orchestration, recovery and database operations."""
