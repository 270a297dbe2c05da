"""Reusable DataFrame operators: ordering, positions and running sums."""
