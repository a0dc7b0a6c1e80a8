"""Command line for the jobs, for use with ``spark-submit`` or ``python -m``.

    python -m tillroll list
    python -m tillroll report customer_metrics --tables /data/tables --show 20
    python -m tillroll report weather_metrics --tables /data/tables --out /data/out/weather
    python -m tillroll publish --tables /data/tables --namespace source --location /data/marts
    python -m tillroll load-wide --tables /data/tables --namespace source --location /data/base
    python -m tillroll load-wide --csv /data/prepared --namespace source
    python -m tillroll load-raw --tables /data/landed --namespace source --quarantine
    python -m tillroll load-raw --tables /data/landed --sales-csv /data/exports --users-json /data/users

The session comes from ``spark-submit`` (or ``local[*]`` when run directly);
it must name a shared ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import landing, loads, publish, raw_load, reports, wide
from tillroll.session import build_session
from tillroll.sources.files import read_users_json
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

#: Read-only jobs by name: each takes (spark, tables folder).
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name[len("run_"):]: getattr(module, name)
    for module in (reports, landing, raw_load, wide)
    for name in dir(module)
    if name.startswith("run_")
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser("list", help="list the reports with what each returns")

    report = jobs.add_parser("report", help="compute one report or mart")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder holding the tables as Parquet")
    report.add_argument("--out", help="write the result here as Parquet (replacing it)")
    report.add_argument("--show", type=int, default=0, help="print this many rows")

    for name, text in (("publish", "compute and store the four marts"),
                       ("load-wide", "load the prepared wide file into the base tables"),
                       ("load-raw", "load landed sales lines, user records and weather "
                                    "responses into the base tables")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--tables", required=name != "load-wide", help="folder holding the tables as Parquet")
        job.add_argument("--namespace", default="source", help="catalog namespace to write")
        job.add_argument("--location", help="folder of the namespace, if it is new")
        if name == "publish":
            job.add_argument("--as-of", help="snapshot date, default today")
            job.add_argument("--mode", choices=("ignore", "overwrite"), default="ignore")
        if name == "load-wide":
            job.add_argument("--csv", help="read the wide file from headered CSV files in this folder")
        if name == "load-raw":
            job.add_argument("--sales-csv", help="read the sales lines from headered CSV files in this folder")
            job.add_argument("--users-json", help="read the users from JSON files in this folder")
            job.add_argument("--seed", type=int, default=landing.DEFAULT_SEED,
                             help="seed of the location draws")
            job.add_argument("--quarantine", action="store_true",
                             help="load the valid part and return the rest with reasons")
    return parser


def describe_reports() -> str:
    """One line per report: its name and the first line of its docstring."""
    width = max(len(name) for name in REPORTS)
    return "\n".join(f"{name:<{width}}  {(REPORTS[name].__doc__ or '').strip().splitlines()[0]}"
                     for name in sorted(REPORTS))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    """Run one job; returns its result DataFrame (None for ``list``)."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "load-wide" and not (args.csv or args.tables):
        parser.error("load-wide needs --tables or --csv")
    if args.job == "list":
        print(describe_reports())
        return None
    session = spark or build_session()
    if args.job == "report":
        result = REPORTS[args.name](session, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
    else:
        target = Warehouse(session, args.namespace, args.location)
        if args.job == "publish":
            result = publish.run_analytics_publish(session, args.tables, as_of=args.as_of,
                                                   mode=args.mode, warehouse=target)
        elif args.job == "load-raw":
            incoming = (raw_load.lines_from_csv(session, args.sales_csv) if args.sales_csv
                        else read_table(session, args.tables, "incoming_sales"))
            users = (read_users_json(session, args.users_json) if args.users_json
                     else read_table(session, args.tables, "user_payloads"))
            outcome = raw_load.load_raw_batch(
                target, incoming, users, read_table(session, args.tables, "weather_payloads"),
                args.seed, args.quarantine)
            result = outcome.written if outcome.written is not None else outcome.report
        else:
            wide_file = (loads.wide_from_csv(session, args.csv) if args.csv
                         else read_table(session, args.tables, "wide_sales"))
            outcome = loads.load_wide_file(target, wide_file)
            result = outcome.violations if outcome.written_sales is None else outcome.written_sales
    if getattr(args, "show", 0) or args.job != "report":
        result.show(getattr(args, "show", 0) or 20, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
