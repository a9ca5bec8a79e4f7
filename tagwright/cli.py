"""Command line for the daily job.

    python -m tagwright.cli refresh  --source /data/tables --stores /shared/stores --as-of 2026-12-28 --segment 2000
    python -m tagwright.cli all      --source ... --stores ... --as-of 2026-12-28 --segments 1100 2000 3110
    python -m tagwright.cli publish  --source ... --stores ... --exports /shared/exports --first 2026-12-22 --last 2026-12-28 --segments 1100 2000 3110
    python -m tagwright.cli backfill --source ... --stores ... --first 2026-12-01 --last 2026-12-31 --segment 2000
    python -m tagwright.cli clear    --stores /shared/stores

``clear`` empties the tag index. After it, segments may be refreshed by one ``refresh``
command each, all at the same time, into the same stores; ``--exports`` also writes the
run's cells and bitmaps to files for external stores.

On a cluster, ship the package with ``spark-submit --py-files tagwright.zip
tagwright/cli.py <command> ...``; the session picks up the cluster's own
defaults plus the settings of :mod:`tagwright.session`.

``--database <name>`` in place of ``--source`` reads the input tables from the catalog.

``--dry-run`` on ``refresh`` computes everything and writes nothing. The
tag counts of the run are printed at the end, one line per segment, work date
and tag value (a dry run: per tag value).
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from tagwright.operators.sinks import ExportFolder
from tagwright.plans import daily
from tagwright.session import builder
from tagwright.sources.tables import catalog_source, parquet_folder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagwright")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "all", "publish", "backfill", "clear"):
        p = sub.add_parser(name)
        p.add_argument("--stores", required=name == "clear", help="shared folder holding the cell and bitmap stores")
        p.add_argument("--prefix", default=daily.DEFAULT_PREFIX, help="bitmap key prefix")
        if name == "clear":
            continue
        inputs = p.add_mutually_exclusive_group(required=True)
        inputs.add_argument("--source", help="folder of <table>.parquet inputs")
        inputs.add_argument("--database", help="catalog database that holds the input tables")
        p.add_argument("--category", default="0")
        for date in ("--first", "--last") if name in ("publish", "backfill") else ("--as-of",):
            p.add_argument(date, required=True)
        if name in ("all", "publish"):
            p.add_argument("--segments", nargs="+", required=True)
        else:
            p.add_argument("--segment", required=True)
        if name in ("refresh", "publish"):
            p.add_argument("--exports", required=name == "publish", help="shared folder for exported cells and bitmaps")
        if name == "refresh":
            p.add_argument("--dry-run", action="store_true")
    args = parser.parse_args(argv)
    dry = getattr(args, "dry_run", False)
    if not dry and not args.stores:
        parser.error("--stores is required unless --dry-run")

    spark = builder("tagwright-" + args.command).getOrCreate()
    stores = None if dry else daily.Stores.at(spark, args.stores)
    if args.command == "clear":
        stores.bitmaps.clear(args.prefix)
        return 0
    source = parquet_folder(spark, args.source) if args.source else catalog_source(spark, args.database)
    run = daily.Run.from_source(spark, source)
    if args.command == "refresh":
        result = daily.refresh_segment_profiles(
            run, args.as_of, args.category, args.segment, stores, args.prefix, dry_run=dry
        )
        if args.exports and not dry:
            sets = (df.withColumn("seg_order", F.lit(1)) for df in (result.merged, result.tags))
            daily.export_runs(*sets, ExportFolder(args.exports), f"{args.as_of}-{args.segment}", args.prefix)
    elif args.command == "all":
        daily.refresh_all_segments(run, args.as_of, args.category, args.segments, stores, args.prefix)
    elif args.command == "publish":
        exports = ExportFolder(args.exports)
        daily.publish_daily_runs(run, args.first, args.last, args.category, args.segments, stores, exports, args.prefix)
    else:
        daily.backfill_work_dates(run, args.first, args.last, args.category, args.segment, stores, args.prefix)
    if dry:
        counts = result.counts
    else:  # the stores keep the counts of other runs too
        first, last = (args.as_of, args.as_of) if "as_of" in args else (args.first, args.last)
        segments = args.segments if "segments" in args else [args.segment]
        counts = stores.tag_counts.read().where(F.col("as_of").between(first, last) & F.col("run_segment").isin(*segments))
    for row in counts.orderBy(*counts.columns[:-1]).toLocalIterator():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
