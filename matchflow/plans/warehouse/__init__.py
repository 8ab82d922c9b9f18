"""Load, export, audit and repair the warehouse."""
