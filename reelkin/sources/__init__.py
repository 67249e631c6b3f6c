"""Read input tables and CSV files, and store results and intermediate data."""
