"""Reusable distributed operators: running aggregates, distinct counts, sessions."""
