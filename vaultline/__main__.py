"""Command line: run the layered refresh or a quality report as a Spark application.

    spark-submit --py-files vaultline.zip vaultline/__main__.py refresh \\
        --landing /data/landing --manifest /data/landing_files.parquet \\
        --store /shared/warehouse --exports /shared/exports

    spark-submit --py-files vaultline.zip vaultline/__main__.py report --silver /shared/exports/silver

``refresh`` exits with status 2 and prints every failed check when the quality gate blocks the
gold tables; ``report`` prints the default suite's report for a stored silver table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vaultline.operators import quality as Q
from vaultline.plans.refresh import RefreshBlocked, refresh
from vaultline.sources.tables import TableStore


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vaultline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="rebuild archive, bronze and silver; gold only if the gate passes")
    run.add_argument("--landing", required=True, help="folder holding the landing CSV files")
    run.add_argument("--manifest", help="Parquet table of file_name, delimiter, header; by default the files' first lines tell")
    run.add_argument("--store", required=True, help="shared folder of the versioned tables")
    run.add_argument("--exports", help="folder for the fixed-path Parquet exports")
    run.add_argument("--checkpoints", help="shared folder for intermediate copies, unless spark.checkpoint.dir is set")
    rep = sub.add_parser("report", help="score the default checks over a silver Parquet table")
    rep.add_argument("--silver", required=True, help="silver Parquet folder")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"vaultline-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "report":
        Q.report(spark.read.parquet(args.silver)).show(truncate=False)
        return 0
    if args.checkpoints and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    manifest = spark.read.parquet(args.manifest) if args.manifest else None
    try:
        outcome = refresh(spark, args.landing, manifest, TableStore(spark, args.store), exports_dir=args.exports)
    except RefreshBlocked as blocked:
        blocked.outcome.summary.show(truncate=False)
        print(str(blocked), file=sys.stderr)
        return 2
    outcome.summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
