"""Table schemas, loading with schema checks, and CSV text output."""
