"""Whole jobs: read the log tables, run operators, publish results."""
