"""Sinks that publish multiple tables atomically to files or a database."""
