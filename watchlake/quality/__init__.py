"""Data quality checks for incoming data, cleaning results and stored layers."""
