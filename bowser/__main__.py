"""Run one job from the command line and write its result as Parquet.

    python -m bowser plans.market.cheapest_in_area /data/fuel /out/cheapest_in_area

The job is named by its module path under ``bowser`` and function name; it reads
the stored tables under the given folder.  On a cluster, submit this module with
``spark-submit`` and set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bowser", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.insight.price_insight")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode for the result")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"bowser.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"bowser {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.out_dir)


if __name__ == "__main__":
    main()
