"""Plumbing shared by the streaming jobs.

Sources are Parquet folders read as file streams with the declared schema.
Sinks are change logs: every micro-batch is written by ``foreachBatch`` to
its own ``epoch=<id>`` folder with overwrite, so a micro-batch that is
replayed after a failure rewrites exactly its own output and nothing else.
Together with the query's checkpoint (offsets and state stores), a restart
neither loses nor repeats rows. Readers keep the newest epoch's row per key.
``compact`` writes these rows as a snapshot from time to time, so that reading
the table costs about its own size and not that of its history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brigade.model import SPECS
from brigade.sources.sinks import nothing_written
from brigade.sources.tables import table_path


def table_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of its files, with the declared schema.

    ``source`` is a data folder holding ``<table>.parquet`` (a file or a
    folder of files); files added later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SPECS[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream lists a folder; the brace pattern names exactly the
    # table's path, so a single Parquet file and a folder of files both work.
    path = table_path(source, table)
    folder, name = path.rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")


class ChangeLog:
    """An append-only table of micro-batch outputs, one folder per epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, batch: DataFrame, epoch: int, partition_by: Sequence[str] = ()) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/epoch={epoch}")

    def read(self, schema: str | None = None) -> DataFrame:
        """Every logged row with its ``epoch``; empty when nothing was logged."""
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException as exc:
            if schema is None or not nothing_written(exc):
                raise
            return self.spark.createDataFrame([], f"{schema}, epoch int")

    def latest(self, key: Sequence[str], columns: Sequence[str], schema: str | None = None) -> DataFrame:
        """The newest logged row of each key (greatest epoch), from the last
        snapshot and the epochs after it."""
        log = self.read(schema)
        mark = self._last_snapshot()
        if mark:
            snapshot = self.spark.read.parquet(self._snapshot_path(mark.upto)).withColumn("epoch", F.lit(mark.upto))
            log = log.where(F.col("epoch") > mark.upto).select(*key, *columns, "epoch").unionByName(snapshot)
        latest = log.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col("epoch")).alias("_row"))
        return latest.select(*key, *[F.col("_row")[c].alias(c) for c in columns])

    def compact(self, key: Sequence[str], columns: Sequence[str], schema: str) -> None:
        """Write a snapshot once the later epochs hold more rows than the last
        one. Call it between runs of the stream. Each row is thus rewritten a
        few times at most. A snapshot counts only when its mark is written, so
        a run that stops halfway changes nothing."""
        mark = self._last_snapshot()
        later = self.read(schema).where(F.col("epoch") > (mark.upto if mark else -1))
        grown = later.agg(F.count("*").alias("n"), F.min("epoch").alias("first"), F.max("epoch").alias("last")).first()
        if grown.first == grown.last or grown.n <= (mark.n if mark else 0):
            return
        self.latest(key, columns, schema).write.mode("overwrite").parquet(self._snapshot_path(grown.last))
        written = self.spark.read.parquet(self._snapshot_path(grown.last))
        self._marks().write(written.agg(F.count("*").alias("n"), F.lit(grown.last).alias("upto")), grown.last)

    def _snapshot_path(self, upto: int) -> str:
        return f"{self.root}_snapshots/{upto}"

    def _marks(self) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.root}_snapshot_marks")

    def _last_snapshot(self) -> Row | None:
        """``upto``, the last epoch in the newest snapshot, and ``n``, its rows."""
        return self._marks().read("n bigint, upto int").orderBy(F.desc("upto")).select("upto", "n").first()


def run_available(
    stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    Rerunning with the same checkpoint resumes after the last committed
    micro-batch; new files are processed, old ones are not read again."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
