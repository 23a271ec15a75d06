"""Reusable DataFrame operators: event deduplication, account resolution, salted top-k
and the iterative graph algorithms."""
