"""brigade: Spark jobs that load, check, correct and report on a restaurant
group's operational tables (seating, staff, shifts, menu, orders and order
lines).

The package is organised as

- ``brigade.model``: declarative table specs (types, keys, checks, relations);
- ``brigade.sources``: reading raw tables with declared schemas, safe writes;
- ``brigade.functions``: column expressions (hours, line totals, parsing);
- ``brigade.operators``: generic table operators (latest state per key,
  audits, key assignment, interval joins, running aggregates, patches);
- ``brigade.plans``: the jobs themselves, each a function of
  ``(spark, data_dir)`` that returns a DataFrame;
- ``brigade.streaming``: the same jobs kept current over arriving data.
"""

__version__ = "0.1.0"
