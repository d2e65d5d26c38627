"""Run one job and store its result.

    python -m brigade plans.sales:quarter_sales_detail /data/restaurant /out/detail
    spark-submit --py-files brigade.zip -m brigade plans.loads:load_staff /data /out/staff

The job is named as ``<module>:<function>`` under the ``brigade`` package; it
is called with the session and the data folder, and its DataFrame is written
as Parquet to the output folder (which must not exist yet, and may not be a
folder the job reads).
"""

from __future__ import annotations

import argparse
import importlib

from brigade.session import build_session
from brigade.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brigade", description="Run one brigade job and write its result as Parquet.")
    parser.add_argument("job", help="module:function under the brigade package, e.g. plans.sales:quarter_sales_detail")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master; defaults to the one spark-submit sets, else local[*]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"brigade.{module_name}"), function_name)
    spark = build_session(args.master)
    write_table(job(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
