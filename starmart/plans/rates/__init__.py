"""Exchange rates, read directly from the raw CSV files."""
