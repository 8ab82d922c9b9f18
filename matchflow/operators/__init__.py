"""Skew-resistant DataFrame operators. Each stays balanced when a hot key holds a large share of the rows."""
