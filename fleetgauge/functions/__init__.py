"""Column expressions for timestamps, data quality and JSON, plus executor-side NumPy helpers."""
