"""Command line: run a batch job or start a stream job.

    python -m tidepool batch word_totals --tables /data/topics --out /data/out/word_totals
    python -m tidepool socket-word-count --host localhost --port 9999
    python -m tidepool topic-word-count --brokers b:9092 --topic lines.raw --out-topic counts --slide 1 --render named
    python -m tidepool report-clean --brokers b:9092 --topic reports.raw --out-topic reports.clean \\
        --archive /archive/report --layout hourly
    python -m tidepool relay --host localhost --port 9999 --brokers b:9092 --topic lines.raw
    python -m tidepool topic-tail --brokers b:9092 --topic lines.raw

Stream jobs keep their checkpoint below ``--checkpoint`` or, by default,
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys

from tidepool.session import build_session, checkpoint_root


def _batch_job(name: str):
    from tidepool.plans import archive, reports, stations, topics, words
    for module in (topics, words, reports, stations, archive):
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown batch job {name!r}")


def _checkpoint(spark, args, name: str) -> str:
    return args.checkpoint or os.path.join(checkpoint_root(spark), name)


def source_options(spark, args: argparse.Namespace, client: dict[str, str]) -> dict[str, str]:
    """Kafka source options of a command; with ``--commits`` they start where
    the group's commits end."""
    from tidepool.sources.topics import kafka_source_options, topic_partitions
    from tidepool.streaming import jobs, sinks

    options = kafka_source_options(args.brokers, args.topic, args.start, extra=client)
    if not getattr(args, "commits", None):
        return options
    return jobs.continue_options(options, sinks.Commits(spark, args.commits, args.group), args.topic,
                                 lambda: topic_partitions(spark, options))


def serve(spark, queries, archives=()) -> None:
    """Wait until a query ends; meanwhile publish what waits in archives."""
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
            for archive in archives:
                archive.publish(spark, due_only=True)
    finally:
        for archive in archives:
            archive.publish(spark)
    for q in queries:
        if not q.isActive:
            q.awaitTermination()


def clean_reports(spark, messages, args: argparse.Namespace, checkpoint: str, client: dict[str, str] | None = None,
                  trigger_s: float | None = 1, archive=None):
    """Start ``report-clean`` on a stream of topic records: print raw and
    cleaned lines, and publish, archive and commit as the arguments say.
    ``archive`` is the sink for ``--archive``, by default one that doesn't
    gather small batches."""
    from tidepool.streaming import jobs, sinks

    layout = args.layout or ("hourly" if args.archive else "separated")
    if args.archive and layout == "separated":
        raise SystemExit("an archive needs the layout hourly or event_date")
    out = [sinks.console_batch(columns=["line"])]
    if args.out_topic:
        out.append(sinks.kafka_batch(args.brokers, args.out_topic, "line", single_writer=True, extra=client))
    if args.archive:
        out.append(archive or sinks.archive_batch(args.archive))
    show = sinks.console_batch(columns=["line"])
    return jobs.start_report_cleaning(
        spark, messages, checkpoint, out, layout=layout, zone=args.zone, trigger_s=trigger_s,
        raw_tap=[lambda df, batch_id: show(jobs.decoded_stream(df), batch_id)],
        commits=[sinks.commit_batch(args.commits, args.group)] if args.commits else None)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tidepool")
    sub = p.add_subparsers(dest="cmd", required=True)

    b = sub.add_parser("batch", help="run a batch job over stored tables and write its result")
    b.add_argument("job")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--format", default="parquet")

    helps = {
        "socket-word-count": "count words of socket lines in tumbling windows of arrival time",
        "topic-word-count": "count words of a topic in tumbling or sliding windows and publish the counts",
        "report-clean": "clean reports, then publish, print and/or archive them",
        "relay": "forward socket lines to a topic",
        "topic-tail": "print every record of a topic as text",
    }
    for name, text in helps.items():
        s = sub.add_parser(name, help=text)
        s.add_argument("--checkpoint")
        if name in ("socket-word-count", "relay"):
            s.add_argument("--host", default="localhost")
            s.add_argument("--port", type=int, required=True)
        if name != "socket-word-count":
            s.add_argument("--brokers", required=True)
            s.add_argument("--topic", required=True)
            s.add_argument("--client", action="append", default=[], metavar="KEY=VALUE",
                           help="a Kafka client property, such as security.protocol=SSL")
        if name not in ("socket-word-count", "relay"):
            s.add_argument("--start", default="latest", help="earliest, latest, offsets as JSON or a time such as 2024-03-04T12:00:00Z; for a new checkpoint")
        if name in ("topic-word-count", "report-clean"):
            s.add_argument("--out-topic")
        if name in ("socket-word-count", "topic-word-count"):
            s.add_argument("--window", type=float, default=5 if name == "socket-word-count" else 2)
        if name == "topic-word-count":
            s.add_argument("--slide", type=float)
            s.add_argument("--render", choices=["compact", "named"], default="compact")
        if name == "report-clean":
            s.add_argument("--archive")
            s.add_argument("--layout", choices=["separated", "hourly", "event_date"],
                           help="hourly where there is an archive, else separated")
            s.add_argument("--roll", type=float, default=60, help="seconds that lines of small batches wait for a common file")
            s.add_argument("--zone", default="UTC")
        if name in ("report-clean", "topic-tail"):
            s.add_argument("--commits", help="table of committed offsets to continue from, and to add to")
            s.add_argument("--group", default=name, help="the consumer group in it")

    args = p.parse_args(argv)
    spark = build_session("tidepool")

    if args.cmd == "batch":
        _batch_job(args.job)(spark, args.tables).write.mode("errorifexists").format(args.format).save(args.out)
        return 0

    from tidepool.sources import read_kafka_stream, read_socket_stream
    from tidepool.streaming import jobs, sinks

    checkpoint, archives = _checkpoint(spark, args, args.cmd), []
    client = {f"kafka.{k}": v for k, _, v in (c.partition("=") for c in getattr(args, "client", []))}
    if args.cmd == "socket-word-count":
        queries = [jobs.start_socket_word_count(spark, read_socket_stream(spark, args.host, args.port), checkpoint,
                                                size_s=args.window)]
    elif args.cmd == "relay":
        queries = [jobs.start_relay(spark, read_socket_stream(spark, args.host, args.port), checkpoint, args.brokers,
                                    args.topic, extra=client)]
    else:
        msgs = read_kafka_stream(spark, source_options(spark, args, client))
        if args.cmd == "topic-word-count":
            out = [sinks.console_batch(columns=["message"])]
            if args.out_topic:
                out.append(sinks.kafka_batch(args.brokers, args.out_topic, "message", single_writer=args.slide is not None, extra=client))
            queries = jobs.start_topic_word_count(spark, msgs, checkpoint, out, size_s=args.window, slide_s=args.slide,
                                                  render=args.render, raw_tap=[sinks.console_batch(columns=["line"])])
        elif args.cmd == "report-clean":
            archives = [sinks.archive_batch(args.archive, roll_s=args.roll)] if args.archive else []
            queries = [clean_reports(spark, msgs, args, checkpoint, client, archive=archives[0] if archives else None)]
        else:
            queries = [jobs.start_topic_tail(spark, msgs, checkpoint,
                                             commits=[sinks.commit_batch(args.commits, args.group)] if args.commits else None)]
    serve(spark, queries, archives)
    return 0


if __name__ == "__main__":
    sys.exit(main())
