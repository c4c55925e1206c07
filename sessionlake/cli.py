"""Scheduled entry points.

    python -m sessionlake.cli replicate --source PATH --replica PATH [--format parquet|jsonl]
                                        [--quarantine PATH] [--lenient]
    python -m sessionlake.cli refresh-marts --replica PATH --marts PATH [--month-sums PATH] [--lenient]

``replicate`` reads the source with the declared schema, loads the replica,
logs the stage counts and the quality report, and exits non-zero when the
gate does not pass.  ``refresh-marts`` recomputes both marts from the whole
replica and upserts them; with ``--month-sums`` it keeps sums of each month there
and reads only months that changed.  Both need ``spark.checkpoint.dir`` on shared
storage.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from sessionlake.operators.quality import QualityGateError
from sessionlake.plans.marts import refresh_marts
from sessionlake.plans.month_refresh import refresh_marts_by_month
from sessionlake.plans.replication import KeylessDocumentError, replicate
from sessionlake.sources.documents import scan_documents


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sessionlake")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("replicate", help="replicate session documents into the month-partitioned replica")
    rep.add_argument("--source", required=True)
    rep.add_argument("--format", default="parquet", choices=["parquet", "jsonl", "json", "orc"])
    rep.add_argument("--replica", required=True)
    rep.add_argument("--quarantine")
    rep.add_argument("--lenient", action="store_true", help="set keyless documents aside instead of failing")
    marts = sub.add_parser("refresh-marts", help="recompute and upsert the daily and device marts")
    marts.add_argument("--replica", required=True)
    marts.add_argument("--marts", required=True)
    marts.add_argument("--month-sums", help="folder for the sums of each month, so that only changed months are read")
    marts.add_argument("--lenient", action="store_true", help="NULL mean / Unknown agent instead of failing")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"sessionlake-{args.command}").getOrCreate()
    try:
        if args.command == "replicate":
            docs = scan_documents(spark, args.source, args.format)
            replicate(spark, docs, args.replica, strict=not args.lenient, quarantine_path=args.quarantine)
        elif args.month_sums:
            refresh_marts_by_month(spark, args.replica, args.month_sums, args.marts, strict=not args.lenient)
        else:
            refresh_marts(spark, args.replica, args.marts, strict=not args.lenient)
    except (QualityGateError, KeylessDocumentError) as exc:
        logging.getLogger("sessionlake").error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
