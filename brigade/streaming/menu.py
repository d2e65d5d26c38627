"""Menu patches applied as they stream in.

Every patch is labelled against the starting menu when it arrives and its
outcome is logged; applicable patches go to a second log. The menu at any
time is the starting menu with, for each cell, the logged applicable patch
of greatest seq: a patch that arrives after a newer one for the same cell
does not override it. A restart resumes from the stream's checkpoint and writes
an interrupted batch again, in place of what it left; patches may arrive in any
order. A patch that a lost checkpoint brings twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.plans.common import Tables
from brigade.plans.menu import build_patched_menu, label_patches
from brigade.session import work_dir
from brigade.streaming.runner import ChangeLog, run_available, table_stream

OUTCOME_SCHEMA = "seq bigint, item_id bigint, column_name string, outcome string"
PATCH_SCHEMA = "seq bigint, item_id bigint, column_name string, value string, submitted_at timestamp_ntz"


def keep_patched_menu(spark: SparkSession, source: str, menu_source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the patches streamed from ``source`` to the menu of
    ``menu_source``; logs live under ``root``. Returns the current menu."""
    menu = Tables(spark, menu_source)["menu_items"]
    outcomes = ChangeLog(spark, f"{root}/outcomes")
    applied = ChangeLog(spark, f"{root}/applied")

    def sink(batch: DataFrame, epoch: int) -> None:
        labelled = label_patches(batch, menu).persist()
        outcomes.write(labelled.select("seq", "item_id", "column_name", "outcome"), epoch)
        applied.write(labelled.where(F.col("outcome") == "applied").select(*PATCH_SCHEMA_COLUMNS), epoch)
        labelled.unpersist()

    run_available(table_stream(spark, source, "menu_patches", max_files_per_trigger), f"{root}/_checkpoints/patches", sink)
    return build_patched_menu(menu, applied.read(PATCH_SCHEMA).drop("epoch").dropDuplicates(["seq"]))


PATCH_SCHEMA_COLUMNS = ["seq", "item_id", "column_name", "value", "submitted_at"]


def stream_menu_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu with streamed patches applied, latest applicable edit per cell."""
    return keep_patched_menu(spark, data_dir, data_dir, work_dir(spark, "stream_menu_patches"))
