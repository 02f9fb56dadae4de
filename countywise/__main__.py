"""Run one job from the command line.

    spark-submit --py-files countywise.zip -m countywise regional_trends /data/reports /out/trends
    python -m countywise publish_trend_snapshot /data/reports /warehouse
    python -m countywise refresh_trends /data/reports /warehouse/stored_trends
    python -m countywise append_trends_sql /data/reports jdbc:mysql://host/database \\
        --table trends --option user=etl --option driver=com.mysql.cj.jdbc.Driver --password-from DB_PASSWORD
    python -m countywise publish_trends_from_catalog jdbc:mysql://host/database \\
        --reports covid.daily_reports --manifest covid.run_manifest --option user=etl --password-from DB_PASSWORD
    python -m countywise --list

A job name ``x`` runs ``run_x(spark, data_dir)`` from the plan modules and writes its result
as Parquet. The publishing jobs write to the place named last: a folder of snapshots with their
manifest, the stored trend table, or a database. A database password is read from the environment variable named.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import os

from countywise.plans import publishing, refresh
from countywise.sources.sinks import SqlTarget

PLAN_MODULES = [
    "analytics", "forecast", "full_history", "history", "jurisdictions", "loading", "manifest", "nearby",
    "outbreaks", "population", "quality", "regional", "reproduction", "revisions", "suggestions",
]

#: Jobs that write to a target of their own kind instead of returning a result.
PUBLISHERS = ["append_trends_sql", "publish_trend_snapshot", "publish_trends_from_catalog", "refresh_trends"]


def runners() -> dict:
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"countywise.plans.{mod_name}")
        for attr in dir(mod):
            if attr.startswith("run_") and callable(getattr(mod, attr)):
                found[attr[4:]] = getattr(mod, attr)
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countywise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("places", nargs="*", help="data folder (not for catalog jobs), then output folder or database URL")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists", help="write mode for a Parquet result")
    sql = parser.add_argument_group("databases")
    sql.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="connection property, repeatable")
    sql.add_argument("--password-from", metavar="VARIABLE", help="environment variable holding the password")
    sql.add_argument("--connections", type=int, default=SqlTarget.connections, help="connections writing at once")
    sql.add_argument("--batch-size", type=int, default=SqlTarget.batch_size, help="rows sent at a time")
    sql.add_argument("--rename-table", default=SqlTarget.rename_table, help="the database's renaming statement")
    sql.add_argument("--table", default="regional_trends", help="table to append to")
    catalog = parser.add_argument_group("catalog tables")
    for name in ("reports", "population", "crosswalk", "manifest"):
        catalog.add_argument(f"--{name}", default=getattr(publishing.CatalogNames, name))
    catalog.add_argument("--run-at", type=dt.datetime.fromisoformat, help="run time, UTC unless it says otherwise (default: now)")
    catalog.add_argument("--prefix", default="dmv_trends", help="start of the new table's name")
    return parser


def sql_target(url: str, args: argparse.Namespace) -> SqlTarget:
    properties = dict(option.split("=", 1) for option in args.option)
    if args.password_from:
        properties["password"] = os.environ[args.password_from]
    return SqlTarget(url, properties, args.connections, args.batch_size, args.rename_table)


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    jobs = runners()
    if args.list or not args.job:
        print("\n".join(sorted([*jobs, *PUBLISHERS])))
        return
    if args.job not in {*jobs, *PUBLISHERS}:
        parser.error(f"no job {args.job!r} (jobs: --list)")
    if len(args.places) != (1 if args.job == "publish_trends_from_catalog" else 2):
        parser.error(f"{args.job} needs other places than {args.places}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"countywise-{args.job}").getOrCreate()
    if args.job == "publish_trends_from_catalog":
        names = publishing.CatalogNames(args.reports, args.population, args.crosswalk, args.manifest)
        run_at = args.run_at or dt.datetime.now(dt.timezone.utc)
        publishing.publish_trends_from_catalog(spark, names, sql_target(args.places[0], args), run_at, args.prefix)
    elif args.job == "publish_trend_snapshot":
        publishing.publish_folder(spark, *args.places)
    elif args.job == "refresh_trends":
        refresh.refresh_folder(spark, *args.places)
    elif args.job == "append_trends_sql":
        publishing.append_folder(spark, args.places[0], sql_target(args.places[1], args), args.table)
    else:
        jobs[args.job](spark, args.places[0]).write.mode(args.mode).parquet(args.places[1])


if __name__ == "__main__":
    main()
