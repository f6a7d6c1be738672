"""Relational building blocks. Each takes and returns DataFrames and keeps work on the executors."""
