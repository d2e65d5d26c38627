"""The command line runs a named job and writes its result."""

from __future__ import annotations

import pytest

from brigade.__main__ import main
from brigade.plans import sales
from brigade.sources.sinks import UnsafeWrite
from tests.conftest import data_dir


def test_runs_a_job_and_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "sums")
    main(["plans.sales:order_line_sums", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == sales.order_line_sums(spark, data_dir("sf0.001")).count()


def test_refuses_to_write_into_the_data_it_reads(spark, tmp_path):
    src = tmp_path / "data"
    for table in ("menu_items", "categories"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(str(src / f"{table}.parquet"))
    target = str(src / "menu_items.parquet")
    with pytest.raises(UnsafeWrite):
        main(["plans.sales:category_menu_profile", str(src), target])
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{data_dir('sf0.001')}/menu_items.parquet").count()
