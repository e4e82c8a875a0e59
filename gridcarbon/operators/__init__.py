"""Reusable DataFrame operators: revisions, lookups, history, windows, checks."""
