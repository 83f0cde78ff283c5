"""Batch jobs. Each reads from the given paths, applies operators and publishes the result."""
