"""Reading the raw tables with their declared schemas.

Each raw table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. ``read_table`` reads it with the schema declared in ``brigade.model``
after comparing that schema with the footers of its files, so an unexpected
column or a changed type in any of them, or a column that all of them lack,
fails the job instead of silently producing NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brigade.model import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declaration."""


# (table, files) pairs whose footers already matched the declaration in this process.
_CHECKED: set[tuple[str, tuple[str, ...]]] = set()


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _same_type(found: T.DataType, declared: T.DataType, zones_known: bool) -> bool:
    # Unless the session tells them apart, zoned and zoneless timestamps both load as timestamp.
    unknown = not zones_known and isinstance(found, T.TimestampType) and isinstance(declared, T.TimestampNTZType)
    return found == declared or unknown


def schema_problems(found: T.StructType, spec: TableSpec, zones_known: bool = True) -> list[str]:
    """Differences between a file schema and the declaration, as messages.
    ``zones_known``: a timestamp without a zone was loaded as timestamp_ntz."""
    declared = {f.name: f.dataType for f in spec.schema.fields}
    present = {f.name: f.dataType for f in found.fields}
    problems = [f"{spec.name}: missing column {c}" for c in declared if c not in present]
    problems += [f"{spec.name}: undeclared column {c}" for c in present if c not in declared]
    problems += [
        f"{spec.name}.{c}: type {present[c].simpleString()} differs from declared {t.simpleString()}"
        for c, t in declared.items()
        if c in present and not _same_type(present[c], t, zones_known)
    ]
    return problems


def read_table(spark: SparkSession, data_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Read one raw table with its declared schema (footer check first)."""
    spec = SPECS[table]
    path = table_path(data_dir, table)
    declared = spark.read.schema(spec.schema).parquet(path)
    if not validate:
        return declared
    # The footer check needs schema inference (a small job per table). Its
    # result is remembered for the exact list of files it covered: new or
    # rewritten part files have new names and are checked again.
    key = (table, tuple(sorted(declared.inputFiles())))
    if key not in _CHECKED:
        zones_known = spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "true"
        try:
            # Spark's tasks read the footers of all files, and fail on types that don't fit together.
            found = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Py4JJavaError as exc:
            if "CANNOT_MERGE_SCHEMAS" not in str(exc.java_exception):
                raise
            raise SchemaMismatch(f"{table}: files differ in their types: {exc.java_exception.getMessage()}") from exc
        problems = schema_problems(found, spec, zones_known)
        if problems:
            raise SchemaMismatch("; ".join(problems))
        _CHECKED.add(key)
    return declared


def read_tables(spark: SparkSession, data_dir: str, tables: Iterable[str], validate: bool = True) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t, validate) for t in tables}
