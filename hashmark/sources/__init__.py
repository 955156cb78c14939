"""Readers and writers for Parquet datasets, season files, the model registry and the run log."""
