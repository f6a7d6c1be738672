"""Readers and writers: Parquet tables, backtick-delimited shards, the ranked CSV report."""
