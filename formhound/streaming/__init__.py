"""Incremental jobs on Structured Streaming: link discovery, extraction and scoring as data arrives."""
