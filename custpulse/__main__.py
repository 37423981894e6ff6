"""Command line: ``python -m custpulse <job> ...``, or ``spark-submit --py-files custpulse.zip
custpulse/__main__.py <job> ...`` on a cluster.

Jobs:
  daily      enrich the day before --run-date, write both summaries, load the history
  backfill   load every delivery day of the activity into the history, in day order
  reconcile  rows of two extracts missing from (or surplus against) each other
"""

from __future__ import annotations

import argparse

from custpulse.session import build_session


def _read(spark, path: str, fmt: str):
    if fmt == "csv":
        return spark.read.option("header", "true").csv(path)
    return spark.read.format(fmt).load(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="custpulse")
    jobs = parser.add_subparsers(dest="job", required=True)

    daily = jobs.add_parser("daily", help="daily enrichment, summaries and history load")
    daily.add_argument("--activity", required=True, help="activity table (Parquet) path")
    daily.add_argument("--activity-days-root", help="read <root>/<yyyy-MM-dd> Avro folders instead")
    daily.add_argument("--profiles", required=True, help="profile envelopes (Parquet) path")
    daily.add_argument("--history", required=True, help="history table folder")
    daily.add_argument("--matched-out", required=True)
    daily.add_argument("--unmatched-out", required=True)
    daily.add_argument("--run-date", required=True, help="yyyy-MM-dd; the job loads the day before")
    daily.add_argument("--summary-files", type=int, default=None)

    backfill = jobs.add_parser("backfill", help="load all delivery days into the history")
    backfill.add_argument("--activity", required=True)
    backfill.add_argument("--profiles", required=True)
    backfill.add_argument("--history", required=True)

    recon = jobs.add_parser("reconcile", help="compare two account extracts by id")
    recon.add_argument("--source", required=True)
    recon.add_argument("--target", required=True)
    recon.add_argument("--format", default="csv", help="csv (with header) or parquet")
    recon.add_argument("--method", choices=["missing", "surplus"], default="missing")
    recon.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session()

    if args.job == "daily":
        from custpulse.plans.daily import run_daily_job
        from custpulse.sources.files import previous_day_scan
        activity = (previous_day_scan(spark, args.activity_days_root, args.run_date)
                    if args.activity_days_root else spark.read.parquet(args.activity))
        loaded = run_daily_job(spark, activity, spark.read.parquet(args.profiles), args.history,
                               args.matched_out, args.unmatched_out, args.run_date, args.summary_files)
        print(f"history rows loaded: {loaded.count()}")
    elif args.job == "backfill":
        from custpulse.plans.history import backfill as run_backfill
        from custpulse.plans.profiles import flatten_envelopes
        loaded = run_backfill(spark, args.history, spark.read.parquet(args.activity),
                              flatten_envelopes(spark.read.parquet(args.profiles)))
        print(f"history rows loaded: {loaded.count()}")
    elif args.job == "reconcile":
        from custpulse.plans.reconcile import reconcile
        from custpulse.schemas import RECON_COLUMNS
        source = _read(spark, args.source, args.format).select(*RECON_COLUMNS)
        target = _read(spark, args.target, args.format).select(*RECON_COLUMNS)
        reconcile(source, target, args.method).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
