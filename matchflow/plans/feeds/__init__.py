"""Ingest, land, parse and monitor the fixtures, odds and player feeds."""
