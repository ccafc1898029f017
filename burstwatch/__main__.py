"""Command line for the jobs, for ``spark-submit`` or ``python -m burstwatch``.

    python -m burstwatch detect APP INPUT ENDPOINT REGION OUTPUT [--start-at TIME] [--drain [--flush]]
    python -m burstwatch store PUBLISHED TABLE
    python -m burstwatch notify DELIVERIES OUTPUT
    python -m burstwatch persist DELIVERIES TABLE_ROOT [--quarantine DIR]
    python -m burstwatch follow DELIVERIES TABLE
    python -m burstwatch detect-sql TABLES_DIR OUTPUT
    python -m burstwatch pseudonymise ARCHIVE OUTPUT

``detect`` runs the address detector on a stream and publishes anomaly records, with
a console preview of each micro-batch and a quarantine folder for rejected records.
It starts with records that arrive after its first launch, unless ``--start-at``
names another time; with ``--drain`` it takes everything there is and stops.
``store`` follows the published records and keeps the anomaly table; ``follow`` does
so for delivered batches as they arrive, and ``notify`` finds flagged addresses among
them. ``persist``, ``detect-sql`` and ``pseudonymise`` work on stored tables and end.

INPUT, PUBLISHED and DELIVERIES are folders of files. For another stream source, name
its connector with ``--format``, its settings with ``--option KEY=VALUE``, and where
the expected columns come from with ``--column NAME=EXPRESSION``; INPUT is then passed
as the option ``stream``, and ENDPOINT and REGION as ``endpoint`` and ``region``,
unless they are ``-``. ``--publish-format`` and ``--publish-option`` choose where
``detect`` publishes.
"""

from __future__ import annotations

import argparse
import os
import datetime as dt
import sys

from burstwatch import schemas
from burstwatch.session import build_session


def _instant(text: str) -> dt.datetime:
    """An ISO 8601 time; UTC unless it names an offset."""
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _stream(spark, args, path: str, schema, columns: list[str], start_at=None, fmt: str = "parquet", **options: str):
    """The input stream of a job: a folder of files, or the connector that the arguments name."""
    from burstwatch.sources.streams import read_event_stream

    if args.format is None:
        return read_event_stream(spark, path, start_at=start_at, fmt=fmt, schema=schema)
    options = {k: v for k, v in {"stream": path, **options}.items() if v != "-"} | dict(args.option)
    named = {name: name for name in columns} | dict(args.column)
    return read_event_stream(spark, None, start_at=start_at, fmt=args.format, schema=None, options=options, columns=named)


def _detect(args) -> int:
    from burstwatch.sources.sinks import RecordSink
    from burstwatch.sources.streams import start_position
    from burstwatch.streaming import detector

    spark = build_session(args.app)
    checkpoint = args.checkpoint or f"{args.output.rstrip('/')}/_checkpoint"
    paths = detector.DetectorPaths(source=args.input, checkpoint=checkpoint, output=args.output)
    start_at = args.start_at if args.drain else start_position(spark, f"{checkpoint}-start", args.start_at)
    raw = _stream(spark, args, args.input, schemas.AUDIT_STREAM, ["arrival_ts", "value"], start_at, endpoint=args.endpoint, region=args.region)
    sink = RecordSink(args.publish_format, dict(args.publish_option))
    queries = [
        detector.start_stream_detector(spark, paths, drain=args.drain, preview_rows=10, raw_stream=raw, sink=sink),
        detector.start_quarantine(spark, paths, drain=args.drain, raw_stream=raw),
    ]
    for q in queries:
        q.awaitTermination()
    if args.drain and args.flush:
        detector.flush_open_windows(spark, paths, sink=sink)
    return 0


def _store(args) -> int:
    from burstwatch.streaming import service

    spark = build_session("burstwatch-store")
    published = _stream(spark, args, args.input, service.PUBLISHED_RECORD, ["value"], fmt="json")
    service.start_table_writer(spark, published, args.output, args.checkpoint or f"{args.output}/_checkpoint", args.drain).awaitTermination()
    return 0


def _follow(args) -> int:
    from burstwatch.streaming import persist

    spark = build_session("burstwatch-follow")
    deliveries = _stream(spark, args, args.input, schemas.ANOMALY_DELIVERIES, schemas.ANOMALY_DELIVERIES.fieldNames())
    checkpoint = args.checkpoint or f"{args.output}-checkpoint"
    persist.start_persist_stream(spark, deliveries, args.output, f"{args.output}-quarantine", checkpoint, args.drain).awaitTermination()
    return 0


def _notify(args) -> int:
    from burstwatch.streaming import notify

    spark = build_session("burstwatch-notify")
    deliveries = _stream(spark, args, args.input, schemas.ANOMALY_DELIVERIES, schemas.ANOMALY_DELIVERIES.fieldNames())
    notify.start_notifier(spark, deliveries, args.output, args.checkpoint or f"{args.output}/_checkpoint", args.drain).awaitTermination()
    return 0


def _detect_sql(args) -> int:
    from burstwatch.functions import records as rec
    from burstwatch.plans import detect
    from burstwatch.sources import sinks
    from burstwatch.sources.tables import read_table

    spark = build_session("burstwatch-sql-detector")
    rows = detect.detect_anomalies_sql(spark, read_table(spark, args.tables_dir, "flat_audit_stream"))
    scored = rows.withColumnRenamed("total", "hits")
    sinks.write_anomaly_stream(rec.anomaly_stream_records(scored, "ip_burst_sql"), f"{args.output}/anomaly_stream")
    return 0


def _persist(args) -> int:
    from burstwatch.plans import anomaly_table as at
    from burstwatch.sources import sinks

    spark = build_session("burstwatch-persist")
    deliveries = spark.read.schema(schemas.ANOMALY_DELIVERIES).parquet(args.deliveries)
    new_rows, rejects = at.persist_anomalies(deliveries)
    if args.quarantine:
        sinks.write_quarantine(rejects, args.quarantine)
    current = sinks.read_table_snapshot(spark, args.table_root, schemas.ANOMALY_TABLE)
    if current is None:
        current = spark.createDataFrame([], schemas.ANOMALY_TABLE)
    sinks.write_table_snapshot(spark, at.upsert_anomaly_table(current, new_rows), args.table_root)
    return 0


def _pseudonymise(args) -> int:
    from burstwatch.plans import archive

    secret = os.environ.get(archive.SECRET_VARIABLE, "").encode()
    if not secret:
        raise SystemExit(f"set {archive.SECRET_VARIABLE} to the secret behind the pseudonyms")
    raw = build_session("burstwatch-pseudonymise").read.parquet(args.archive)
    archive.pseudonymise_archive(raw, secret).write.parquet(args.output)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="burstwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    live = argparse.ArgumentParser(add_help=False)
    live.add_argument("--checkpoint", help="checkpoint folder (default: in or beside the output)")
    live.add_argument("--drain", action="store_true", help="process available input and stop")
    live.add_argument("--format", help="stream connector to read from, instead of files")
    live.add_argument("--option", type=_pair, action="append", default=[], metavar="KEY=VALUE", help="setting of the connector")
    live.add_argument("--column", type=_pair, action="append", default=[], metavar="NAME=EXPRESSION", help="expected column from the connector's")
    d = sub.add_parser("detect", help="streaming address detector", parents=[live])
    d.add_argument("app", help="application name")
    d.add_argument("input", help="landing folder of raw records, or the connector's stream")
    d.add_argument("endpoint", help="endpoint of the connector")
    d.add_argument("region", help="region of the connector")
    d.add_argument("output", help="folder for windows, anomaly records and quarantine")
    d.add_argument("--start-at", type=_instant, help="skip records that arrived before this ISO 8601 time (default: the first launch)")
    d.add_argument("--publish-format", help="connector to publish to, instead of JSON files")
    d.add_argument("--publish-option", type=_pair, action="append", default=[], metavar="KEY=VALUE", help="setting of that connector")
    d.add_argument("--flush", action="store_true", help="with --drain: emit still-open windows at the end")
    d.set_defaults(run=_detect)
    for name, run, text in (
        ("store", _store, "published records into the anomaly table, as they come"),
        ("follow", _follow, "delivered batches into the anomaly table, as they come"),
        ("notify", _notify, "notices of flagged addresses, at most one an hour for each"),
    ):
        f = sub.add_parser(name, help=text, parents=[live])
        f.add_argument("input", help="folder of records, or the connector's stream")
        f.add_argument("output", help="folder of the results")
        f.set_defaults(run=run)
    s = sub.add_parser("detect-sql", help="SQL detector over stored flat events")
    s.add_argument("tables_dir", help="folder holding flat_audit_stream.parquet")
    s.add_argument("output", help="folder for the published anomaly records")
    s.set_defaults(run=_detect_sql)
    p = sub.add_parser("persist", help="delivered anomaly batches into the keyed table")
    p.add_argument("deliveries", help="Parquet deliveries (batch_id, delivered_at, body)")
    p.add_argument("table_root", help="root folder of the keyed anomaly table")
    p.add_argument("--quarantine", help="folder for rejected records")
    p.set_defaults(run=_persist)
    a = sub.add_parser("pseudonymise", help="raw archive without names, addresses, accounts and keys")
    a.add_argument("archive", help="Parquet folder of raw records")
    a.add_argument("output", help="new folder for the result")
    a.set_defaults(run=_pseudonymise)
    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
