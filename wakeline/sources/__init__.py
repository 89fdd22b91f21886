"""Readers and writers for raw CSV uploads, Parquet tables, exports and shared scratch space."""
