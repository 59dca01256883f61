"""Topic messages as DataFrames.

A topic dump is a table of messages with ``topic``, ``msg_partition``,
``msg_offset``, ``msg_time`` (broker append time), ``msg_key`` and a body
(``value`` text, or ``payload`` bytes).  ``(topic, msg_partition,
msg_offset)`` names one message; dumps may hold a message twice as identical
rows.  Arrival order is ascending ``(msg_time, msg_partition, msg_offset)``.

Live topics are read with Spark's Kafka source, which yields the same
columns after :func:`kafka_as_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``.

    Parsing message bodies is CPU-bound work fused into the scan stage.
    When the table scans as fewer splits than the cluster has cores (a
    small table, or files of one row group), the rows are spread over the
    cores so that parsing uses every one; large tables already scan as many
    splits and are left as they are.
    """
    from sensorflow.session import configure_json, make_importable
    make_importable(spark)
    configure_json(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # spreading by message id also gives the per-message deduplication
        # the distribution it needs, so that shuffle is not repeated
        ids = [c for c in MESSAGE_ID if c in df.columns]
        df = df.repartition(cores, *ids) if len(ids) == len(MESSAGE_ID) else df.repartition(cores)
    return df


def once_per_message(df: DataFrame) -> DataFrame:
    """Keep each message once.

    Copies are identical rows, so callers narrow ``df`` to the columns
    they need first; the shuffle then moves only those columns, and the
    partial aggregate removes copies that share a map task.
    """
    keys = [c for c in MESSAGE_ID if c in df.columns]
    return df.dropDuplicates(keys)


def kafka_source_options(bootstrap: str, topic: str, *,
                         starting: str = "earliest",
                         group_id: str | None = None,
                         max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``spark.readStream.format("kafka")``.

    ``starting`` is ``earliest``, ``latest`` or Spark's JSON map of
    per-partition offsets (see :func:`sensorflow.sources.offsets.
    starting_offsets_json`).  Spark tracks progress in the checkpoint, not in
    the consumer group; ``group_id`` only names the consumer for brokers'
    quotas and ACLs.
    """
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "true"}
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_as_messages(kafka_df: DataFrame, binary: bool = False) -> DataFrame:
    """Rename Kafka source columns to the topic-dump layout."""
    body = F.col("value") if binary else F.col("value").cast("string")
    return kafka_df.select(
        F.col("topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        body.alias("payload" if binary else "value"))


def read_topic_stream(spark: SparkSession, source: str, *,
                      fmt: str = "parquet", schema=None,
                      options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a topic as a stream of messages.

    ``fmt="kafka"`` reads a broker (``source`` is the bootstrap list and
    ``options`` must hold ``subscribe``); any file format reads a folder of
    dump files, which is how jobs are replayed and tested offline.
    """
    from sensorflow.session import configure_json, make_importable
    make_importable(spark)
    configure_json(spark)
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.options(**(options or {}))
        return kafka_as_messages(reader.load())
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**(options or {})).load(source)
