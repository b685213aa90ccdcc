"""Command line for the scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files velotrips.zip -m velotrips clean --input /landing/raw --output /lake/cleaned
    python -m velotrips land --archives /landing/archives --period 202407 --output /landing/raw
    python -m velotrips refresh --archives /landing/archives --period 202407 \\
        --store /lake/cleaned --table warehouse.monthly_trips
    python -m velotrips backfill --records /lake/ride_records --first 202301 --last 202412 \\
        --store /lake/cleaned --table warehouse.monthly_trips
    python -m velotrips restate --records /lake/ride_records --published-at '2024-06-15 00:00:00' \\
        --table warehouse.monthly_trips
    python -m velotrips models --table warehouse.monthly_trips --period 202407
    python -m velotrips ingest --landing /landing/raw --output /lake/ingested --checkpoint /chk/ingest
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from velotrips.functions.periods import parse_period
from velotrips.session import use_wall_clock


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="velotrips", description="Shared-bike trip jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="clean raw trip CSV into Parquet partitioned by year and month")
    clean.add_argument("--input", nargs="+", required=True, help="CSV files or folders")
    clean.add_argument("--output", required=True, help="root of the cleaned Parquet store")
    clean.add_argument("--period", help="YYYYMM for every row instead of the file names' periods")
    clean.add_argument("--files-per-period", type=int, help="files written per period")
    clean.add_argument("--no-line-breaks", action="store_true", help="no field holds a line break: split large files")

    land = sub.add_parser("land", help="unpack one period's ZIP archives into the raw CSV landing folder")
    land.add_argument("--archives", required=True, help="landing folder of ZIP archives")
    land.add_argument("--period", required=True, help="YYYYMM")
    land.add_argument("--output", required=True, help="root of the raw CSV folders, one per period")

    refresh = sub.add_parser("refresh", help="whole monthly run from one period's ZIP archives")
    refresh.add_argument("--archives", required=True, help="landing folder of ZIP archives")
    refresh.add_argument("--period", required=True, help="YYYYMM")
    refresh.add_argument("--store", required=True, help="root of the cleaned Parquet store")
    refresh.add_argument("--table", required=True, help="monthly trip table, namespace.name")
    refresh.add_argument("--staging-schema", default="staging_data")
    refresh.add_argument("--analytics-schema", default="analytics_data")

    backfill = sub.add_parser("backfill", help="reprocess a range of periods from raw trip rows")
    backfill.add_argument("--records", required=True, help="Parquet of raw rows with source_file")
    backfill.add_argument("--first", required=True, help="first period YYYYMM")
    backfill.add_argument("--last", required=True, help="last period YYYYMM")
    backfill.add_argument("--store", required=True)
    backfill.add_argument("--table", required=True)
    backfill.add_argument("--analytics-schema", default="analytics_data")

    restate = sub.add_parser("restate", help="publish again the months that files landed since a given time have changed")
    restate.add_argument("--records", required=True, help="Parquet of raw rows with source_file and landed_at")
    restate.add_argument("--published-at", help="UTC time of the last publication; without it every month is new")
    restate.add_argument("--table", required=True)
    restate.add_argument("--analytics-schema", default="analytics_data")

    models = sub.add_parser("models", help="views and report tables of one period of the monthly table")
    models.add_argument("--table", required=True)
    models.add_argument("--period", required=True)
    models.add_argument("--staging-schema", default="staging_data")
    models.add_argument("--analytics-schema", default="analytics_data")

    ingest = sub.add_parser("ingest", help="clean the raw files that arrived since the last run")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--output", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--max-files-per-trigger", type=int)
    ingest.add_argument("--no-line-breaks", action="store_true", help="no field holds a line break: split large files")

    forecast = sub.add_parser("forecast", help="forecast daily departures per station from the monthly table")
    forecast.add_argument("--table", required=True)
    forecast.add_argument("--output", required=True, help="folder of the tables tested, errors and next_month")

    load = sub.add_parser("load", help="load stored months that pass the ride id checks into the monthly table")
    load.add_argument("--store", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--checks-table", required=True)
    load.add_argument("--report-only", action="store_true", help="load months that fail the checks as well")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = use_wall_clock(spark or SparkSession.builder.appName(f"velotrips-{args.command}").getOrCreate())
    if args.command == "clean":
        from velotrips.plans.storage_jobs import clean_trip_files

        period = parse_period(args.period) if args.period else None
        stored = clean_trip_files(spark, args.input, args.output, period, args.files_per_period, not args.no_line_breaks)
        result = {"periods": sorted(tuple(r) for r in stored.select("year", "month").distinct().collect())}
    elif args.command == "land":
        from velotrips.plans.archive_jobs import land_archive_month
        from velotrips.sources.archives import read_archive_folder

        archives = read_archive_folder(spark, args.archives, args.period)
        landed, unusable = land_archive_month(spark, archives, args.period, args.output)
        result = {"rows": landed.count(), "unusable_archives": unusable}
    elif args.command == "refresh":
        from velotrips.plans.monthly import refresh_month
        from velotrips.sources.archives import read_archive_folder

        run = refresh_month(
            spark, read_archive_folder(spark, args.archives, args.period), args.period, args.store, args.table,
            args.staging_schema, args.analytics_schema,
        )
        result = {"tables": run.tables, "checks": run.checks, "unusable_archives": run.unusable_archives}
    elif args.command == "backfill":
        from velotrips.plans.monthly import backfill_months

        records = spark.read.parquet(args.records)
        result = {"tables": backfill_months(spark, records, args.first, args.last, args.store, args.table,
                                            args.analytics_schema)}
    elif args.command == "restate":
        from velotrips.plans.monthly import restate_months

        moved = restate_months(spark, spark.read.parquet(args.records), args.published_at, args.table, args.analytics_schema)
        result = {"months": [r.asDict() for r in moved.orderBy("year", "month").collect()]}
    elif args.command == "models":
        from velotrips.plans.monthly import build_monthly_models

        run = build_monthly_models(spark, args.table, args.period, args.staging_schema, args.analytics_schema)
        result = {"views": run.views, "tables": run.tables, "checks": run.checks}
    elif args.command == "load":
        from velotrips.plans.storage_jobs import load_checked_months

        checks = load_checked_months(spark, args.store, args.table, args.checks_table, not args.report_only)
        kept_back = [] if args.report_only else [f"{r.year}{r.month:02}" for r in checks.where("NOT passed").collect()]
        result = {"table": args.table, "kept_back": sorted(kept_back)}
        if kept_back:
            raise SystemExit(f"months that fail the ride id checks were not loaded: {', '.join(sorted(kept_back))}")
    elif args.command == "forecast":
        from velotrips.operators.enrichment import enrich_trips
        from velotrips.operators.staging import stage_trips
        from velotrips.plans.forecast_jobs import publish_forecast

        tables = publish_forecast(enrich_trips(stage_trips(spark.table(args.table))), args.output)
        result = {"tables": tables, "errors": spark.read.parquet(tables["errors"]).first().asDict()}
    else:
        from velotrips.streaming.ingest import incremental_ingest

        incremental_ingest(spark, args.landing, args.output, args.checkpoint, args.max_files_per_trigger,
                           not args.no_line_breaks)
        result = {"output": args.output}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
