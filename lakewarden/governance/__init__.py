"""Data governance checks: data quality, raw zone health and privacy."""
