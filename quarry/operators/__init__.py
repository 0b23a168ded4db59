"""Operators Spark has no single built-in for, composed from DataFrame operations:
exact-size sampling, per-group top-k, and sliding windows built from panes."""
