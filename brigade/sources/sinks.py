"""Writing tables safely.

Parquet tables cannot be updated in place, and overwriting a folder that the
same plan reads empties it before the read happens. Every correction in this
package therefore returns a new table state, and ``write_table`` refuses to
write to a folder its own frame reads.

``publish_together`` writes several tables to a new version folder and only
then appends a commit record to the root's commit log, so a reader that
follows the log sees all of the tables of a version or none of them. Commit
records and progress records are tiny JSON tables written with Spark's own
writers, so they live wherever the tables live (a shared file system or an
object store) and survive the loss of any executor.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"


class UnsafeWrite(ValueError):
    """The target folder is also an input of the frame being written."""


def nothing_written(exc: AnalysisException) -> bool:
    """True when a read failed because the table has no files yet."""
    return any(reason in str(exc) for reason in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"))


def _normalise(path: str) -> str:
    path = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path


def reads_path(df: DataFrame, path: str) -> bool:
    """True when one of the files ``df`` reads lies inside ``path``."""
    target = _normalise(path)
    for f in df.inputFiles():
        src = _normalise(f)
        if src == target or src.startswith(target + "/"):
            return True
    return False


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, refusing to replace or extend one of its own inputs."""
    if reads_path(df, path):
        raise UnsafeWrite(f"refusing to write {path}: the frame reads from it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_record(spark: SparkSession, path: str, record: dict) -> None:
    """Append one JSON record to a small log table at ``path``."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "append"
    ).text(path)


def read_records(spark: SparkSession, path: str) -> list[dict]:
    """All records of a log table, or an empty list when it does not exist yet."""
    try:
        rows = spark.read.text(path).where(F.length("value") > 0).collect()
    except AnalysisException as exc:
        if not nothing_written(exc):
            raise
        return []
    return [json.loads(r.value) for r in rows]


def publish_together(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], version: str, partition_by: Mapping[str, list[str]] | None = None) -> dict[str, str]:
    """Write every table under ``root/<version>/``, then append the commit record.

    A failure while writing leaves no commit record, so readers of ``root``
    keep seeing the previous version: the tables are published together or
    not at all.
    """
    base = f"{root.rstrip('/')}/{version}"
    paths = {name: write_table(df, f"{base}/{name}", partition_by=(partition_by or {}).get(name)) for name, df in tables.items()}
    append_record(spark, f"{root.rstrip('/')}/{COMMIT_LOG}", {"version": version, "tables": paths, "committed_at": time.time_ns()})
    return paths


def latest_version(spark: SparkSession, root: str) -> dict | None:
    """The commit record of the latest version under ``root``, or None."""
    return max(read_records(spark, f"{root.rstrip('/')}/{COMMIT_LOG}"), key=lambda r: r.get("committed_at", 0), default=None)


def published_paths(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Table paths of the latest committed version under ``root``, or None."""
    latest = latest_version(spark, root)
    return latest and latest["tables"]


def published_parts(spark: SparkSession, root: str, table: str) -> list[str]:
    """The paths of ``table`` in all committed versions under ``root``: for tables
    that each version adds to instead of replacing them."""
    return [r["tables"][table] for r in read_records(spark, f"{root.rstrip('/')}/{COMMIT_LOG}") if table in r["tables"]]
