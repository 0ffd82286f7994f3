"""Reusable DataFrame operators: history, quality flags, graphs, sketches."""
