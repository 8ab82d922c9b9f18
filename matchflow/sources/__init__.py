"""Readers for Parquet inputs, CSV downloads and the feed's API."""
