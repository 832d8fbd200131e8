"""Readers and writers: raw archive exports, Parquet tables and catalog tables."""
