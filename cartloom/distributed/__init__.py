"""Primitives for joins, running totals, pair generation and graphs that stay parallel under heavy key skew."""
