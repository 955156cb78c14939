"""Batch entry points. Each takes a session and paths, and writes its results to those paths."""
