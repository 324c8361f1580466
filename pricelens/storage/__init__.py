"""Table storage: shared scratch space and atomically replaced Parquet folders."""
