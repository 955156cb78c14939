"""Streaming entry points.

Each job watches a directory for new Parquet files and incrementally updates tables in an output
directory, which also holds its checkpoint. When restarted with the same output directory, it
resumes without data loss or duplicates. Corrections can arrive a year late, so there are no
watermarks and late data is never dropped.
"""
