"""Command-line entry for the jobs: build, check and release a warehouse, or curate incrementally.

The exit status is 0 when the job succeeds and 1 when a release gate fails (after the
evidence is written), so a scheduler can stop downstream work on a bad run.
"""

from __future__ import annotations

import argparse
import sys

from contrail.functions import contract as C
from contrail.plans import jobs
from contrail.session import build_session
from contrail.sources import raw_log
from contrail.streaming import curation


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and return the exit status."""
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__)
    parser.add_argument("--master", help="Spark master URL, when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="rebuild the warehouse from a raw-log folder and export CSVs")
    build.add_argument("--raw-log", required=True)
    build.add_argument("--warehouse", required=True)
    build.add_argument("--exports")
    check = sub.add_parser("check", help="gate the current warehouse and write the quality evidence")
    check.add_argument("--warehouse", required=True)
    check.add_argument("--reports", required=True)
    release = sub.add_parser("release", help="build, gate, write evidence, export only when every gate passes")
    release.add_argument("--raw-log", required=True)
    release.add_argument("--warehouse", required=True)
    release.add_argument("--reports", required=True)
    release.add_argument("--exports", required=True)
    curate = sub.add_parser("curate", help="incrementally curate newly landed events and refresh gold")
    curate.add_argument("--landing", required=True, help="folder of landed raw events")
    curate.add_argument("--format", choices=["parquet", "json"], default="parquet")
    curate.add_argument("--warehouse", required=True)
    curate.add_argument("--checkpoint", required=True)
    curate.add_argument("--max-files", type=int, default=100, help="files per micro-batch")
    args = parser.parse_args(argv)

    spark = build_session(f"contrail-{args.command}", master=args.master)
    try:
        if args.command == "build":
            jobs.warehouse_build_job(spark, args.raw_log, args.warehouse, args.exports).show(truncate=False)
        elif args.command == "check":
            jobs.quality_check_job(spark, args.warehouse, args.reports).show(truncate=False)
        elif args.command == "curate":
            reader = spark.readStream.option("maxFilesPerTrigger", str(args.max_files))
            if args.format == "json":
                events = reader.schema(C.RAW_WITH_EXTRAS_SCHEMA).option("pathGlobFilter", "*.{json,jsonl}").json(args.landing)
            else:
                events = reader.schema(spark.read.parquet(args.landing).schema).parquet(args.landing)
            curation.start_curation_job(events, args.warehouse, args.checkpoint).awaitTermination()
            curation.read_gold(spark, args.warehouse, C.GOLD_SUMMARY).show(truncate=False)
        else:
            lines = raw_log.read_raw_log_lines(spark, args.raw_log)
            jobs.release_job(
                spark,
                lines,
                args.warehouse,
                args.reports,
                args.exports,
                suffixes=raw_log.LANDED_SUFFIXES,
                register=True,
            ).show(truncate=False)
    except jobs.QualityGateFailure as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
