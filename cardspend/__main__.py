"""Command line: run the nightly build, the daily refresh, the reports or the
live ingestion over a folder of tables.

    python -m cardspend build   --tables DIR --out DIR [--as-of 2016-06-15]
    python -m cardspend refresh --tables DIR --out DIR --start 2016-06-08 --as-of 2016-06-15
    python -m cardspend holder-report --tables DIR --summaries DIR [--log DIR] --out DIR [--as-of ...]
    python -m cardspend issuer-report --summaries DIR --out DIR [--category groceries]
    python -m cardspend ingest  --topic SOURCE --out DIR [--kafka] [--trigger "1 second"]
"""

from __future__ import annotations

import argparse
import datetime as dt

from cardspend.plans import batch as B
from cardspend.plans import from_tables
from cardspend.plans import reports as R
from cardspend.plans.inputs import Summaries, history_records, load_log
from cardspend.session import build_session
from cardspend.sources.tables import read_table
from cardspend.streaming import ingest
from cardspend.streaming.topic import read_topic_stream


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardspend")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build")
    refresh = sub.add_parser("refresh")
    holder = sub.add_parser("holder-report")
    holder.add_argument("--summaries", required=True, help="summaries stored by build at --as-of")
    holder.add_argument("--log", default=None, help="live log stored by ingest; default: the tables' messages")
    for p in (build, refresh, holder):
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--as-of", type=_date, default=from_tables.AS_OF)
    refresh.add_argument("--start", type=_date, required=True)
    issuer = sub.add_parser("issuer-report")
    issuer.add_argument("--summaries", required=True)
    issuer.add_argument("--out", required=True)
    issuer.add_argument("--category", default=None)
    live = sub.add_parser("ingest")
    live.add_argument("--topic", required=True, help="folder of message files, or Kafka servers with --kafka")
    live.add_argument("--topics", default="card-transactions")
    live.add_argument("--kafka", action="store_true")
    live.add_argument("--out", required=True)
    live.add_argument("--trigger", default="1 second")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "build":
        B.build_from_records(spark, history_records(spark, args.tables), args.out, args.as_of).show()
    elif args.command == "refresh":
        B.daily_refresh(spark, from_tables.history_since(spark, args.tables), args.out,
                        args.start, args.as_of).show()
    elif args.command == "holder-report":
        summaries = Summaries.read(spark, args.summaries, args.as_of)
        log = ingest.read_log(spark, args.log) if args.log else load_log(spark, args.tables)
        requests = read_table(spark, args.tables, "holder_requests")
        R.holder_report(requests, summaries, log, args.as_of).write.parquet(args.out)
    elif args.command == "issuer-report":
        summaries = Summaries.read(spark, args.summaries)
        R.issuer_report(summaries.monthly_all, summaries.percentiles, args.category).write.json(args.out)
    elif args.command == "ingest":
        msgs = read_topic_stream(spark, args.topic, args.topics, fmt="kafka" if args.kafka else "files")
        queries = [
            ingest.start_live_log(msgs, f"{args.out}/log", f"{args.out}/_checkpoints/log", args.trigger),
            ingest.start_quarantine(msgs, f"{args.out}/quarantine", f"{args.out}/_checkpoints/quarantine",
                                    args.trigger),
            ingest.start_archive(msgs, f"{args.out}/archive", f"{args.out}/_checkpoints/archive", args.trigger),
        ]
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
