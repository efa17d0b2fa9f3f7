"""Reports covering the raw tables and all three workloads."""
