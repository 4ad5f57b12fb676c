"""Readers and writers for Parquet extracts, databases, text exports and the tables persisted by the jobs."""
