"""All-or-nothing batches.

A load labels every input row ``inserted``, ``skipped`` or ``rejected``. The
whole batch is accepted only when nothing is rejected; ``batch_ok`` carries
that decision on every row. The outcomes are checkpointed once and the
decision is an action on the saved rows: a guard inside an unused column
would be pruned away and never fire, and deciding from a subquery would
compute the outcomes twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.session import checkpointed


def outcome(reason: Column, skipped: Column | None = None) -> Column:
    """'rejected' when a rule failed, else 'skipped' when ``skipped`` holds, else 'inserted'."""
    expr = F.when(reason.isNotNull(), F.lit("rejected"))
    if skipped is not None:
        expr = expr.when(F.coalesce(skipped, F.lit(False)), F.lit("skipped"))
    return expr.otherwise(F.lit("inserted"))


def decide(outcomes: DataFrame, failed: Column | None = None) -> tuple[DataFrame, bool]:
    """Checkpoint the outcomes once, take the batch decision with a cheap
    action on the saved rows (no row may satisfy ``failed``, by default a
    non-NULL reason) and carry it as ``batch_ok`` on every row.

    The outcomes are computed a single time; the decision and any later
    write read the saved rows."""
    frozen = checkpointed(outcomes)
    bad = failed if failed is not None else F.col("reason").isNotNull()
    ok = frozen.where(bad).isEmpty()
    return frozen.withColumn("batch_ok", F.lit(ok)), ok
