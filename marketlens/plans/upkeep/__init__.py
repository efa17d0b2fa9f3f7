"""Data maintenance jobs: ingest source files, apply order updates and rebuild missing results."""
