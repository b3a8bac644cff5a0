"""Data quality checks, reconciliation and profiling for the sales tables."""
