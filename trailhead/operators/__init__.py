"""Reusable DataFrame operators: top-1 per key, pivots and melts, anchored counts."""
