"""Command line: run the race report or any job against an archive.

    python -m paddock report BASE OUT [--csv] [--overwrite]
    python -m paddock preview NAME BASE [--rows N] [--csv]
    python -m paddock query NAME BASE OUT [--format parquet|csv]
    python -m paddock live VIEW SOURCE OUT [--pits PITS] [--available-now]
    python -m paddock list

BASE holds ``<table>.parquet`` for each archive table. ``report`` writes the
six report results as headered CSV folders under OUT and prints their row
counts; with ``--csv``, BASE holds the public archive's CSV files instead
(``drivers.csv`` and so on, with their original headers). ``preview`` prints the
leading rows of one of the report's tables or results. ``query`` writes one job's result to OUT; ``live`` runs a streaming view
(``clean`` and ``quarantine`` read a lap-timing feed folder, ``pits`` a pit
stop folder, the others the cleaned laps table written by ``clean``, ``screen`` also a pit stop folder) with
its checkpoint under OUT, until stopped or, with ``--available-now``, until
the input present at start is processed. The Spark session comes
from the environment (spark-submit or a local default); jobs that need
scratch space use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from paddock import jobs
from paddock.plans import exports, previews
from paddock.sources.archive import read_archive
from paddock.sources.csv import write_csv
from paddock.sources.schemas import REPORT_TABLES
from paddock.sources.tables import read_tables
from paddock.streaming import live

LIVE_VIEWS = ("clean", "quarantine", "order", "fastest", "windows", "sessions", "pits", "screen")


def run_live(spark: SparkSession, view: str, source: str, out: str, available_now: bool, pits: str | None = None) -> None:
    """Start one live view; blocks until it stops."""
    table, ckpt = f"{out}/table", f"{out}/checkpoint"
    if view == "clean":
        q = live.run_clean_laps(spark, live.feed_stream(spark, source), table, ckpt, available_now)
    elif view == "quarantine":
        q = live.run_append(live.late_messages(live.feed_stream(spark, source)), table, ckpt, available_now)
    elif view == "pits":
        q = live.run_keyed(live.pit_stop_means(live.pit_stop_stream(spark, source)), table, ckpt, available_now)
    else:
        laps = live.laps_stream(spark, source)
        if view == "order":
            q = live.run_keyed(live.running_order(laps), table, ckpt, available_now)
        elif view == "screen":
            q = live.run_keyed(live.screen_updates(laps, live.pit_stop_stream(spark, pits)), table, ckpt, available_now)
        elif view == "fastest":
            q = live.run_keyed(live.fastest_lap(laps), table, ckpt, available_now)
        elif view == "windows":
            q = live.run_append(live.lap_count_windows(laps), table, ckpt, available_now)
        else:
            q = live.run_append(live.stoppage_sessions(laps), table, ckpt, available_now)
    if not available_now:
        q.awaitTermination()


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write the six report results as CSV folders")
    rep.add_argument("base")
    rep.add_argument("out")
    rep.add_argument("--csv", action="store_true", help="read the public archive's CSV files")
    rep.add_argument("--overwrite", action="store_true")
    pre = sub.add_parser("preview", help="print the leading rows of a report table or result")
    pre.add_argument("name", choices=previews.PREVIEWED)
    pre.add_argument("base")
    pre.add_argument("--rows", type=int, default=20)
    pre.add_argument("--csv", action="store_true", help="read the public archive's CSV files")
    q = sub.add_parser("query", help="write one job's result")
    q.add_argument("name", choices=job_names())
    q.add_argument("base")
    q.add_argument("out")
    q.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    lv = sub.add_parser("live", help="run a streaming view")
    lv.add_argument("view", choices=LIVE_VIEWS)
    lv.add_argument("source")
    lv.add_argument("out")
    lv.add_argument("--pits", help="the pit stop feed folder, for the view 'screen'")
    lv.add_argument("--available-now", action="store_true")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "live" and args.view == "screen" and not args.pits:
        parser.error("the view 'screen' needs --pits")

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"paddock-{args.command}").getOrCreate()
    if args.command == "live":
        run_live(spark, args.view, args.source, args.out, args.available_now, args.pits)
        return 0
    if args.command in ("report", "preview"):
        read = read_archive if args.csv else read_tables
        tables = read(spark, args.base, *REPORT_TABLES)
    if args.command == "preview":
        for row in previews.preview(tables, args.name, args.rows).orderBy("place").collect():
            print("\t".join("" if cell is None else cell for cell in row.cells))
        return 0
    if args.command == "report":
        counts = exports.export_report(spark, tables, args.out, args.overwrite)
        for row in counts.collect():
            print(f"{row.output}\t{row.rows}")
        return 0
    result = getattr(jobs, args.name)(spark, args.base)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
