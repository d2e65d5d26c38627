"""The schema check covers every file of a table, whichever comes first."""

import pytest
from pyspark.sql import functions as F

from brigade.sources.tables import SchemaMismatch, read_table
from tests.conftest import data_dir

CHANGES = {
    "retyped": lambda rows: rows.withColumn("end_time", F.col("end_time").cast("string")),
    "zoned": lambda rows: rows.withColumn("shift_date", F.col("shift_date").cast("timestamp")),
    "undeclared": lambda rows: rows.withColumn("note", F.lit("x")),
}


@pytest.mark.parametrize("bad_first", [True, False])
@pytest.mark.parametrize("change", CHANGES)
def test_one_bad_file_fails_the_job(spark, tmp_path, change, bad_first):
    shifts = spark.read.parquet(f"{data_dir('sf0.001')}/shifts.parquet").limit(20).coalesce(1)
    for bad in (bad_first, not bad_first):
        (CHANGES[change](shifts) if bad else shifts).write.mode("append").parquet(str(tmp_path / "shifts.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "shifts")


def test_a_zoned_timestamp_is_not_a_zoneless_one(spark, tmp_path):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/guest_orders.parquet").limit(20)
    orders.write.parquet(str(tmp_path / "good" / "guest_orders.parquet"))
    assert read_table(spark, str(tmp_path / "good"), "guest_orders").count() == 20
    orders.withColumn("changed_at", F.col("changed_at").cast("timestamp")).write.parquet(str(tmp_path / "bad" / "guest_orders.parquet"))
    with pytest.raises(SchemaMismatch, match="changed_at"):
        read_table(spark, str(tmp_path / "bad"), "guest_orders")
