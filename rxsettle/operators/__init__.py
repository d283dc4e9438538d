"""Generic DataFrame operators with no claims-specific logic.

All handle data skew: a hot key may hold a third of all rows and is never sent to a single task.
"""
