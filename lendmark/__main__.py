"""Command line: list the jobs, or run one on a folder of tables.

    python -m lendmark list
    python -m lendmark run collateral_fluctuation /data/tables --output /data/out/status
    spark-submit --py-files lendmark.zip lendmark/__main__.py run councils_report /data/tables

``run`` starts a session (on a cluster with ``lendmark.session.CLUSTER_CONF``
where spark-submit set nothing), runs the job, and either writes its rows as Parquet
to ``--output`` (replacing it) or prints the row count and a 20-row preview.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from lendmark.plans import analytics, councils, exports, lending, quality, risk, sketches, streaming, synthetic
from lendmark.session import CLUSTER_CONF

PLAN_MODULES = (lending, councils, analytics, quality, risk, exports, sketches, synthetic, streaming)


def jobs() -> dict:
    """Every runnable job: plan functions taking (spark, tables_dir, ...)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _session(checkpoint_dir: str | None) -> SparkSession:
    """The session to run in.  On a cluster, ``CLUSTER_CONF`` is applied where
    spark-submit set nothing; in local mode shuffles use twice the cores and
    the default state store, since thousands of partitions only cost time on
    one machine."""
    builder = SparkSession.builder.appName("lendmark")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.sql.shuffle.partitions", str(2 * spark.sparkContext.defaultParallelism))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return spark
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_CONF.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendmark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here as Parquet, replacing it")
    run.add_argument("--checkpoint-dir", help="shared folder for written tables and checkpoints")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = _session(args.checkpoint_dir)
    result: DataFrame = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
