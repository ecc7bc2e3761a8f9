"""Command line: run a load, the report or the streaming ingest on a folder.

    python -m salesmart load-normalized INPUT
    python -m salesmart load-star INPUT
    python -m salesmart load-xml INBOX WAREHOUSE
    python -m salesmart report INPUT OUTPUT [--from-star]
    python -m salesmart ingest INBOX TABLE CHECKPOINT [--follow]

INPUT is a folder of the input tables as Parquet. Loads write under the session's
warehouse folder (``spark.sql.warehouse.dir``); the report is written as JSON
lines, computed from every matched sale or, with ``--from-star``, from the star
tables a previous ``load-star`` stored for INPUT. Submit with
``spark-submit -m salesmart ...`` or run in local mode.
"""

from __future__ import annotations

import argparse

from salesmart import jobs
from salesmart.plans import analytics, loads, reports
from salesmart.session import build_session
from salesmart.streaming import ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("load-normalized", "load-star"):
        commands.add_parser(name).add_argument("input")
    xml = commands.add_parser("load-xml")
    xml.add_argument("inbox")
    xml.add_argument("warehouse")
    report = commands.add_parser("report")
    report.add_argument("input")
    report.add_argument("output")
    report.add_argument("--from-star", action="store_true", help="read the stored star facts")
    stream = commands.add_parser("ingest")
    stream.add_argument("inbox")
    stream.add_argument("table")
    stream.add_argument("checkpoint")
    stream.add_argument("--follow", action="store_true", help="keep polling for new files")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "load-normalized":
        jobs.load_normalized(spark, args.input)
    elif args.command == "load-star":
        jobs.load_star(spark, args.input)
    elif args.command == "load-xml":
        loads.load_xml_folder(spark, args.inbox, args.warehouse)
    elif args.command == "report":
        if args.from_star:
            by_rep, by_region = loads.star_measures(spark, jobs.warehouse_for(spark, args.input))
            lines = reports.sales_report(
                analytics.top_reps_per_year(by_rep),
                analytics.sales_by_year_region(by_region),
                analytics.sales_by_year_quarter(by_region),
            )
        else:
            lines = jobs.sales_report(spark, args.input)
        lines.write.mode("overwrite").json(args.output)
    elif args.command == "ingest":
        query = ingest.start_txn_ingest(
            spark, args.inbox, args.table, args.checkpoint, available_now=not args.follow
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
