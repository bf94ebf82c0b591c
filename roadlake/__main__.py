"""Command line: land the feeds, tail a topic, run a live job, or run a job over a lake folder.

    python -m roadlake land --brokers broker:9092 --lake s3a://bucket [--every "30 seconds"]
    python -m roadlake land --envelopes /data/topics --lake /data/lake --available-now
    python -m roadlake tail --brokers broker:9092 --topic vehical_data --work /data/tail
    python -m roadlake live streaming_congestion --brokers broker:9092 --work /data/congestion --every "30 seconds"
    python -m roadlake run trip_summary --root /data/lake [--output /data/out/trips]

Storage credentials and cluster settings come from ``spark-submit --conf`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from roadlake.plans import analytics, lake, messages, streams

JOB_MODULES = (analytics, messages, lake, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _transport(args):
    from roadlake.sources.transport import KafkaTransport, ParquetTransport
    if args.brokers:
        return KafkaTransport(args.brokers)
    return ParquetTransport(args.envelopes, glob=args.glob)


def _source(args):
    """Envelope streams of some topics, micro-batches bounded when asked (backfills)."""
    transport = _transport(args)
    bound = args.max_per_trigger

    def read(spark, topics):
        if bound and args.brokers:
            return transport.read_stream(spark, topics, max_offsets_per_trigger=bound)
        if bound:
            return transport.read_stream(spark, topics, max_files_per_trigger=bound)
        return transport.read_stream(spark, topics)
    return transport, read


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("land", "tail", "live"):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--brokers", help="Kafka bootstrap servers")
        src.add_argument("--envelopes", help="folder of Parquet topic envelopes")
        p.add_argument("--glob", help="file pattern of the envelope files in that folder")
        p.add_argument("--available-now", action="store_true",
                       help="process what is there and stop")
        p.add_argument("--every", help="processing-time trigger, e.g. '30 seconds'")
        p.add_argument("--max-per-trigger", type=int,
                       help="bound each micro-batch: offsets (Kafka) or files (envelope folder)")
    sub.choices["land"].add_argument("--lake", required=True, help="lake root (data/, checkpoints/)")
    sub.choices["land"].add_argument("--quarantine", action="store_true",
                                     help="also keep unreadable messages in data/quarantine")
    sub.choices["tail"].add_argument("--topic", required=True)
    sub.choices["tail"].add_argument("--work", required=True, help="folder for positions and checkpoint")
    sub.choices["live"].add_argument("job", help="a job of roadlake.plans.streams, such as streaming_congestion")
    sub.choices["live"].add_argument("--work", required=True, help="folder for the job's table and checkpoint")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    from roadlake.session import build_session
    spark = build_session(f"roadlake-{args.command}")

    if args.command == "land":
        from roadlake.sources.lake import LakeLayout
        from roadlake.streaming.ingest import FeedPipeline
        _, read = _source(args)
        pipeline = FeedPipeline(spark, read, LakeLayout(args.lake),
                                quarantine_name="quarantine" if args.quarantine else None)
        pipeline.start(available_now=args.available_now, processing_time=args.every)
        pipeline.await_termination()
    elif args.command == "tail":
        from roadlake.streaming.ingest import tail_topic
        tail_topic(spark, _transport(args), args.topic, args.work,
                   available_now=args.available_now, processing_time=args.every)
        if not args.available_now:
            spark.streams.awaitAnyTermination()
    elif args.command == "live":
        every = None if args.available_now else args.every or "0 seconds"  # one micro-batch after another
        find_job(args.job)(spark, None, run=streams.Live(_transport(args), args.work, every))
        if every:
            spark.streams.awaitAnyTermination()
    else:
        result = find_job(args.job)(spark, args.root)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
