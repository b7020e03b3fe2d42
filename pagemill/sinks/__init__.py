"""Sinks: the records table (Parquet) and the object store (one object per row)."""
