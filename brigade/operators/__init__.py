"""Generic table operators: latest state per key, keys and ids, loads, audits, updates and bucketed ordered computations."""
