"""Test helpers: row builders, result comparisons and a sequential reference model of the shop."""
