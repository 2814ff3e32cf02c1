"""Storage layer: Parquet tables with atomic commits, and per-run scratch space."""
