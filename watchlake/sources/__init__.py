"""File I/O for landing CSV files, Parquet tables and shared scratch space."""
