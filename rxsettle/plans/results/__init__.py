"""Results (MRR): claim settlement outcomes reported to manufacturers."""
