"""Readers for marketplace source tables, and storage for results, models and incrementally updated tables."""
