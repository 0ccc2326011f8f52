"""Input schemas, readers for Parquet and multi-header CSV, and versioned output tables."""
