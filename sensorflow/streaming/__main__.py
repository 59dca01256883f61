"""Command line for the streaming jobs.

    python -m sensorflow.streaming trailing --source DIR_OR_BROKERS --sink DIR \\
        --checkpoint DIR [--format kafka --topic sensor.raw] [--keys project_guid]

Jobs: trailing, hopping, relay, mark, monitor, and enrich and copy, whose sink
is a catalog table.  The checkpoint folder must be
on shared storage; a restart with the same folder resumes where the job
stopped.  Jobs on a live topic run until they are stopped; replays of files end
with the last file unless ``--every`` is given.
"""

from __future__ import annotations

import argparse

from sensorflow.session import build_session
from sensorflow.sources.topics import kafka_source_options
from sensorflow.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sensorflow.streaming")
    parser.add_argument("job", choices=["trailing", "hopping", "relay", "mark", "monitor", "enrich", "copy"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--sink", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="parquet", help="parquet, json or kafka")
    parser.add_argument("--topic", help="topic to subscribe to (kafka)")
    parser.add_argument("--starting-offsets", default="earliest")
    parser.add_argument("--every", help="run until stopped, with a micro-batch this often, "
                                        "e.g. '10 seconds' (the default for kafka)")
    parser.add_argument("--max-per-batch", type=int, help="most messages in a micro-batch (kafka)")
    parser.add_argument("--sink-topic", help="send records to this topic of the source's brokers "
                                             "(trailing, hopping, mark); rejects stay in files")
    parser.add_argument("--keys", default=None, help="comma-separated key columns")
    parser.add_argument("--dedupe-within", default=None,
                        help="drop repeated copies of a message within this broker-time delay, "
                             "e.g. '10 minutes' (for replayed dumps)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master or "local[*]")
    opts = None
    schema = None
    if args.format == "kafka":
        opts = kafka_source_options(args.source, args.topic, starting=args.starting_offsets,
                                    max_offsets_per_trigger=args.max_per_batch)
    else:
        schema = spark.read.format(args.format).load(args.source).schema
    live = "60 seconds" if args.job == "relay" else "10 seconds"
    every = args.every or (live if args.format == "kafka" else None)
    trigger = {"processingTime": every} if every else None
    publish = {"publish": jobs.kafka_sink_options(args.source, args.sink_topic)
               if args.sink_topic else None}
    common = {"source_format": args.format, "schema": schema, "source_options": opts}
    keys = tuple(args.keys.split(",")) if args.keys else None
    once = {"once_within_delay": args.dedupe_within}
    place = (spark, args.source, args.sink, args.checkpoint)
    if args.job == "trailing":
        queries = jobs.trailing_features_stream(*place, keys=keys or ("group_key",), trigger=trigger,
                                                **common, **once, **publish)
    elif args.job == "hopping":
        queries = [jobs.hopping_features_stream(*place, keys=keys or ("group_key",), trigger=trigger,
                                                **common, **publish)]
    elif args.job == "relay":
        queries = jobs.relay_stream(*place, interval=every,
                                    available_now=every is None, **common, **once)
    elif args.job == "mark":
        queries = jobs.mark_processed_stream(*place, trigger=trigger, **common, **once, **publish)
    elif args.job in ("enrich", "copy"):
        insert = jobs.sql_enrichment_stream if args.job == "enrich" else jobs.table_copy_stream
        queries = [insert(*place, trigger=trigger, **common)]
    else:
        queries = jobs.feature_monitor_stream(*place, trigger=trigger, **common)
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
