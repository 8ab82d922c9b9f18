"""Column expressions. All are lenient: unparseable values become null."""
