"""Monitoring jobs: repeated messages, undecodable messages, devices outside
their limits, drift of stored features, and inputs for device models.

Like the jobs in :mod:`sensorflow.plans.batch`, each takes a SparkSession and
the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.eventtime import epoch_day, parse_event_time
from sensorflow.functions.jsonfields import json_text, parse_json_object
from sensorflow.operators.classifier import MEASUREMENTS, device_features
from sensorflow.operators.devices import device_table, enrichment_reason
from sensorflow.operators.features import FEATURE_NAMES, decode_feature_messages, feature_readback
from sensorflow.operators.proto import decode_payloads
from sensorflow.plans.batch import sensor_trailing_features
from sensorflow.sources.topics import ARRIVAL_ORDER, MESSAGE_ID, once_per_message, read_table

# Offsets of one partition that share a task when equal bodies are compared.
OFFSET_BLOCK = 1 << 20


def _seconds_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def reading_dedupe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: copies in the dump and bodies sent again at later
    offsets, with the longest time a body was repeated after.

    Bodies are compared by their digests.  A body sent very often is compared
    in blocks of offsets first, then from block to block.
    """
    body = F.when(F.col("value") != "", F.sha2("value", 256)).alias("body")
    messages = (read_table(spark, folder, "sensor_messages")
                .select("msg_partition", "msg_offset", "msg_time", body)
                .groupBy("msg_partition", "msg_offset")
                .agg(F.count("*").alias("rows"), F.min("msg_time").alias("msg_time"), F.min("body").alias("body"))
                .withColumn("block", F.floor(F.col("msg_offset") / OFFSET_BLOCK)))
    same_body = Window.partitionBy("msg_partition", "body", "block").orderBy("msg_offset")
    blocks = (messages.withColumn("gap", _seconds_between(F.lag("msg_time").over(same_body), F.col("msg_time")))
              .groupBy("msg_partition", "body", "block")
              .agg(F.sum("rows").alias("rows"), F.count("*").alias("messages"), F.max("gap").alias("gap"),
                   F.min("msg_time").alias("first"), F.max("msg_time").alias("last")))
    before = F.lag("last").over(Window.partitionBy("msg_partition", "body").orderBy("block"))
    sent = F.col("body").isNotNull()
    return (blocks.withColumn("before", before)
            .groupBy("msg_partition")
            .agg(F.sum("rows").alias("dump_rows"),
                 (F.sum("rows") - F.sum("messages")).alias("copies"),
                 F.sum("messages").alias("messages"),
                 F.sum(F.when(sent, F.col("messages") - F.col("before").isNull().cast("int")).otherwise(0))
                 .alias("resent"),
                 F.max(F.when(sent, F.greatest("gap", _seconds_between(F.col("before"), F.col("first")))))
                 .alias("longest_resend_seconds")))


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of protobuf readings and feature records that cannot be
    decoded, each message once, its body unchanged and with one reason."""
    payloads = decode_payloads(read_table(spark, folder, "proto_messages"))
    payloads = payloads.where(~F.col("parsed")).select(
        *MESSAGE_ID, "msg_time", F.col("payload").alias("body"),
        F.when(F.col("payload").isNull(), "no_body").otherwise("bad_payload").alias("reason"))
    reason = (F.when(F.coalesce("value", F.lit("")) == "", "no_body")
              .when(parse_json_object(F.col("value")).isNull(), "not_json").otherwise("no_features"))
    records = decode_feature_messages(read_table(spark, folder, "feature_messages"))
    records = records.where(~F.col("decoded")).select(
        *MESSAGE_ID, "msg_time", F.col("value").cast("binary").alias("body"), reason.alias("reason"))
    return once_per_message(payloads).unionByName(once_per_message(records))


def _runs(rows: DataFrame, keys: list[str], order: list[str], aggregates: list[Column]) -> DataFrame:
    """One row per longest run of rows of ``keys`` with the same ``outside``."""
    by_time = Window.partitionBy(*keys).orderBy(*order)
    starts = F.coalesce(F.lag("outside").over(by_time) != F.col("outside"), F.lit(True)).cast("int")
    return (rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_time))
            .groupBy(*keys, "run", "outside").agg(*aggregates).drop("run"))


def limit_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for each unbroken stretch of readings of a device whose
    trailing means leave the limits of its project.

    Stretches are found day by day and then joined across days, so no task
    holds all readings of a device.
    """
    outside = F.lit(False)
    for feature, measure in zip(FEATURE_NAMES, ("temperature", "humidity")):
        for broken in (F.col(feature) < F.col(f"min_{measure}"), F.col(feature) > F.col(f"max_{measure}")):
            outside = outside | F.coalesce(broken, F.lit(False))
    device, names = ["project_guid", "sensor_id"], ["project_name", "site"]
    order = ["event_time", *ARRIVAL_ORDER]
    profiles = spark.read.parquet(f"{folder}/project_profiles.parquet")
    rows = (sensor_trailing_features(spark, folder).where("sensor_id IS NOT NULL")
            .join(profiles, "project_guid")
            .select(*device, *names, F.struct(*order).alias("first"), F.col("event_time").alias("ended"),
                    F.lit(1).cast("long").alias("readings"), outside.alias("outside"),
                    F.to_date("event_time").alias("day"),
                    *[F.col(feature).alias(f"{side}_{feature[8:]}") for feature in FEATURE_NAMES
                      for side in ("least", "greatest")]))
    extremes = [f"{side}_{feature[8:]}" for feature in FEATURE_NAMES for side in ("least", "greatest")]
    merged = [F.min("first").alias("first"), F.max("ended").alias("ended"), F.sum("readings").alias("readings"),
              *[F.first(name).alias(name) for name in names],
              *[(F.min if name.startswith("least") else F.max)(name).alias(name) for name in extremes]]
    daily = _runs(rows, [*device, "day"], ["first"], merged)
    return _runs(daily, device, ["first"], merged).where("outside").select(
        "first.msg_partition", "first.msg_offset", *device, *names, F.col("first.event_time").alias("started"),
        "ended", "readings", *extremes)


def feature_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and day, how far the feature records that an earlier
    deployment stored differ from the trailing means of the same readings.

    Stored and new rows meet on project, sensor, id and timestamp in one
    aggregation; of rows that share all four the last to arrive counts.
    """
    reading = ["project_guid", "sensor_id", "id", "timestamp"]
    history = read_table(spark, folder, "feature_history")
    sensor = json_text(parse_json_object(F.col("value")), "$.sensor_id").alias("sensor_id")
    stored = (decode_feature_messages(history).where("decoded")
              .select("*", sensor).where(parse_event_time(F.col("timestamp")).isNotNull()))
    arrived, means = F.struct(*ARRIVAL_ORDER), F.struct(*FEATURE_NAMES)
    nothing = F.lit(None)
    both = (stored.select(*reading, arrived.alias("stored_at"), means.alias("stored"), nothing.alias("new_at"),
                          nothing.alias("new"))
            .unionByName(sensor_trailing_features(spark, folder).select(
                *reading, nothing.alias("stored_at"), nothing.alias("stored"), arrived.alias("new_at"),
                means.alias("new"))))
    pairs = both.groupBy(*reading).agg(F.max_by("stored", "stored_at").alias("stored"),
                                       F.max_by("new", "new_at").alias("new")).where("stored IS NOT NULL")
    drift = {feature: F.abs(F.col(f"stored.{feature}") - F.col(f"new.{feature}")) for feature in FEATURE_NAMES}
    matched, changed = F.col("new").isNotNull(), F.lit(False)
    for apart in drift.values():
        changed = changed | F.coalesce(apart > 0.005, F.lit(True))
    return (pairs.groupBy("project_guid", epoch_day(parse_event_time(F.col("timestamp"))).alias("day"))
            .agg(F.count("*").alias("stored"), F.count_if(matched).alias("matched"),
                 F.count_if(matched & changed).alias("changed"),
                 *[how(apart).alias(f"{name}_{feature[8:]}_drift") for feature, apart in drift.items()
                   for name, how in (("mean", F.avg), ("max", F.max))]))


def device_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable device record with the features its project had when the
    record arrived; no later message changes a row.

    The latest features are looked up within the hour first and carried over
    from earlier hours otherwise, so no task holds a whole project.
    """
    records = enrichment_reason(read_table(spark, folder, "device_records")).where("reason IS NULL").drop("reason")
    fields = [F.col(old).alias(new) for old, new in
              (("projectGuid", "project_guid"), ("sensorId", "sensor_id"), ("timestamp", "timestamp"))]
    records = once_per_message(device_features(device_table(records)).select(
        *MESSAGE_ID, "msg_time", *fields, *MEASUREMENTS))
    features = feature_readback(read_table(spark, folder, "feature_messages")).where("project_guid IS NOT NULL")
    found = F.struct(F.col("msg_time").alias("at"), *FEATURE_NAMES)
    rows = (records.withColumn("is_record", F.lit(True))
            .unionByName(features.select("project_guid", *ARRIVAL_ORDER, F.lit(False).alias("is_record"),
                                         found.alias("features")), allowMissingColumns=True)
            .withColumn("hour", F.date_trunc("hour", "msg_time")))
    # features that arrive at the same moment as a record count for it
    so_far = Window.partitionBy("project_guid", "hour").orderBy("msg_time", "is_record", "msg_partition", "msg_offset")
    latest = F.last("features", ignorenulls=True)
    earlier_hours = Window.partitionBy("project_guid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where("project_guid IS NOT NULL").groupBy("project_guid", "hour")
               .agg(F.max_by("features", F.when(~F.col("is_record"), F.struct(*ARRIVAL_ORDER))).alias("features"))
               .select("project_guid", "hour", latest.over(earlier_hours).alias("carried")))
    return (rows.withColumn("features", latest.over(so_far)).where("is_record")
            .join(carried, ["project_guid", "hour"], "left")
            .withColumn("features", F.coalesce("features", "carried"))
            .select("msg_partition", "msg_offset", "project_guid", "sensor_id", "timestamp", *MEASUREMENTS,
                    *[F.col(f"features.{name}").alias(name) for name in FEATURE_NAMES],
                    _seconds_between(F.col("features.at"), F.col("msg_time")).alias("feature_age_seconds")))
