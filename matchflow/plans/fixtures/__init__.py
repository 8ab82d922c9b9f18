"""Normalise raw fixtures snapshots into relational tables and report on the snapshots."""
