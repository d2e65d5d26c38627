"""Test suite: jobs against DuckDB statements, brute-force counts, round trips and held-out accuracy."""
