"""Batch jobs over stored topic dumps, one function per job.

Every job takes a SparkSession and the folder holding the tables
(``sensor_messages``, ``feature_messages``, ``device_records``,
``proto_messages``, ``consumer_offsets`` as parquet) and returns a
DataFrame; nothing is collected.  Jobs read whole tables: filters and
column selections reach the parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.eventtime import epoch_day, parse_event_time
from sensorflow.functions.jsonfields import parse_json_object
from sensorflow.functions.rounding import round_half_even_exact
from sensorflow.operators.arrival import arrival_trailing_mean
from sensorflow.operators.decode import (READING_COLUMNS, accepted_readings,
                                         quality_by_project_day,
                                         rejected_messages)
from sensorflow.operators.devices import (device_table, enrichment_rejects,
                                          extract_device_features,
                                          keyed_static_enrichment, sql_enrichment,
                                          table_copy)
from sensorflow.operators.features import feature_readback as _readback
from sensorflow.operators.fleet import clock_skew, reporting_gaps
from sensorflow.operators.features import latest_by_project
from sensorflow.operators.proto import decode_payloads, encode_payload
from sensorflow.operators.records import feature_record, mark_processed
from sensorflow.operators.trailing import range_trailing_mean
from sensorflow.operators.windows import (hopping_mean, instant_mean,
                                          late_drops, tumbling_mean)
from sensorflow.sources.offsets import from_positions, start_positions
from sensorflow.sources.topics import ARRIVAL_ORDER, once_per_message, read_table

TRAILING_SECONDS = 30
DAY_SECONDS = 86400

# consumer groups and the topics they read
GROUPS = {
    "feature-extraction": ("sensor.raw", "sensor_messages", "earliest"),
    "inference-relay": ("device.raw", "device_records", "latest"),
    "feature-monitor": ("sensor.features", "feature_messages", "latest"),
    "pb-decoder": ("sensor.raw.pb", "proto_messages", "earliest"),
}


def _readings(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return accepted_readings(read_table(spark, folder, "sensor_messages"), extra)


def _arrival_seconds():
    return F.unix_micros(F.col("msg_time")) / F.lit(1_000_000.0)


def _rounded(df: DataFrame, names=("average_temperature", "average_humidity")) -> DataFrame:
    for n in names:
        df = df.withColumn(n, round_half_even_exact(F.col(n)))
    return df


# ---------------------------------------------------------------------------
# decoding and quality


def reading_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sensor readings, typed: the input of every feature job."""
    return _readings(spark, folder).select(*READING_COLUMNS)


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: sensor messages no feature job can use, with a reason."""
    return rejected_messages(read_table(spark, folder, "sensor_messages")).select(
        "msg_partition", "msg_offset", "reason", "value")


def reading_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and broker day: messages, accepted, rejections by reason."""
    return quality_by_project_day(read_table(spark, folder, "sensor_messages"))


# ---------------------------------------------------------------------------
# arrival-order trailing means (the deployed job and its keyed forms)


def _trailing_by_arrival(spark, folder, keys, extra=(), payload=None):
    readings = _readings(spark, folder, extra)
    payload = payload or ["msg_partition", "msg_offset", "project_guid", "id", "timestamp"]
    out = arrival_trailing_mean(readings, keys, TRAILING_SECONDS, ARRIVAL_ORDER,
                                _arrival_seconds(), payload=payload + list(extra))
    return _rounded(out)


def trailing_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed job: 30 s trailing means by arrival under one key (the
    first character of the raw body), per accepted reading."""
    return _trailing_by_arrival(spark, folder, ["group_key"]).select(
        "msg_partition", "msg_offset", "project_guid", "id", "timestamp",
        "average_temperature", "average_humidity")


def trailing_features_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed trailing job keyed by project."""
    return _trailing_by_arrival(spark, folder, ["project_guid"]).select(
        "msg_partition", "msg_offset", "project_guid", "id", "timestamp",
        "average_temperature", "average_humidity")


def sensor_trailing_features(spark: SparkSession, folder: str) -> DataFrame:
    """The trailing means keyed by (project, sensor), with the event time and
    place in arrival order of each reading."""
    return _trailing_by_arrival(spark, folder, ["project_guid", "sensor_id"], payload=[
        *ARRIVAL_ORDER, "project_guid", "sensor_id", "id", "timestamp", "event_time"])


def trailing_features_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed trailing job keyed by (project, sensor)."""
    return sensor_trailing_features(spark, folder).select(
        "msg_partition", "msg_offset", "project_guid", "sensor_id", "id", "timestamp",
        "average_temperature", "average_humidity")


def feature_record_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed job's sink messages: each reading's body with ``doubles``
    replaced by its trailing ``features``."""
    # frames are computed on narrow rows; bodies (some several KB) join back
    # by message id afterwards instead of travelling through (and being
    # cached by) the chunk pass.  The join keeps accepted messages only, so
    # bodies need no second parse.
    # The join uses the message id the deduplication is partitioned by, so
    # the bodies are not shuffled a second time.
    messages = read_table(spark, folder, "sensor_messages")
    ids = ["topic", "msg_partition", "msg_offset"]
    frames = arrival_trailing_mean(accepted_readings(messages, keep_topic=True), ["group_key"],
                                   TRAILING_SECONDS, ARRIVAL_ORDER, _arrival_seconds(),
                                   payload=ids)
    bodies = once_per_message(messages.select(*ids, "value"))
    out = _rounded(frames).join(bodies, ids)
    record = feature_record(F.col("value"), {
        "average_temperature": F.col("average_temperature"),
        "average_humidity": F.col("average_humidity")})
    return out.select("msg_partition", "msg_offset", record.alias("record"))


# ---------------------------------------------------------------------------
# event-time range trailing means


def _range(spark, folder, keys, width, ties="all"):
    readings = _readings(spark, folder)
    return _rounded(range_trailing_mean(readings, keys, width, ties=ties,
                                        arrival=ARRIVAL_ORDER))


def trailing_mean_range_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, means over its project's readings in ``[t - 30 s, t]``."""
    return _range(spark, folder, ["project_guid"], TRAILING_SECONDS).select(
        "msg_partition", "msg_offset", "project_guid", "event_time", "readings",
        "average_temperature", "average_humidity")


def trailing_mean_range_global(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, means over all readings in ``[t - 30 s, t]``."""
    return _range(spark, folder, [], TRAILING_SECONDS).select(
        "msg_partition", "msg_offset", "event_time", "readings",
        "average_temperature", "average_humidity")


def trailing_mean_daily_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, means over its project's readings of the last day."""
    return _range(spark, folder, ["project_guid"], DAY_SECONDS).select(
        "msg_partition", "msg_offset", "project_guid", "event_time", "readings",
        "average_temperature", "average_humidity")


def trailing_mean_arrival_ties_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Range frame where same-second readings count once they have arrived."""
    return _range(spark, folder, ["project_guid"], TRAILING_SECONDS, ties="arrival").select(
        "msg_partition", "msg_offset", "project_guid", "readings",
        "average_temperature", "average_humidity")


# ---------------------------------------------------------------------------
# window aggregates


def instant_mean_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a project sharing an event second, in window [t - 30 s, t)."""
    return instant_mean(_readings(spark, folder), ["project_guid"], TRAILING_SECONDS).select(
        "project_guid", "window_end", "window_start", "readings", "id", "timestamp",
        "average_temperature", "average_humidity")


def hopping_backfill_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """20 s windows sliding by 5 s per project; late readings kept."""
    return hopping_mean(_readings(spark, folder), ["project_guid"])


def hopping_features_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping windows per project with a zero-delay watermark shared by the
    whole stream: readings arriving after a window closed are left out."""
    return hopping_mean(_readings(spark, folder), ["project_guid"], drop_late=True).select(
        "project_guid", "window_start", "window_end", "id", "timestamp",
        "average_temperature", "average_humidity")


def hopping_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alternate job: hopping windows under the first-character key, with
    a zero-delay watermark."""
    return hopping_mean(_readings(spark, folder), ["group_key"], drop_late=True,
                        last_fields=("project_guid", "id", "timestamp")).select(
        "group_key", "window_start", "window_end", "project_guid", "id", "timestamp",
        "average_temperature", "average_humidity")


def tumbling_minute_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and event-time minute: count, means, temperature range."""
    return tumbling_mean(_readings(spark, folder), ["project_guid"], 60)


def late_window_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the zero-delay hopping job leaves out of closed windows."""
    drops = late_drops(_readings(spark, folder))
    return drops.filter(F.col("dropped_windows") > 0).select(
        "msg_partition", "msg_offset", "project_guid", "event_time", "watermark",
        "dropped_windows")


def late_readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and broker day: readings, partly and fully dropped, and
    the greatest lateness (watermark minus event time) of dropped ones."""
    drops = late_drops(_readings(spark, folder))
    lateness = F.when(F.col("dropped_windows") > 0,
                      F.unix_seconds("watermark") - F.unix_seconds("event_time"))
    return (drops.withColumn("day", epoch_day(F.col("msg_time")))
            .groupBy("project_guid", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("dropped_windows").between(1, 3)).alias("partly_dropped"),
                 F.count_if(F.col("dropped_windows") == 4).alias("fully_dropped"),
                 F.max(lateness).cast("bigint").alias("max_lateness_seconds")))


# ---------------------------------------------------------------------------
# approximate fleet statistics


def approx_temperature_quantiles(spark: SparkSession, folder: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Per project and event day: exact count and approximate median and 95th
    percentile temperature (rank error at most 1/accuracy)."""
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (_readings(spark, folder).withColumn("day", epoch_day(F.col("event_time")))
            .groupBy("project_guid", "day")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
            .select("project_guid", "day", "readings",
                    F.col("__q")[0].alias("p50_temperature"),
                    F.col("__q")[1].alias("p95_temperature")))


def approx_active_sensors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per project and event day: readings with a sensor id and an estimate
    of the distinct sensors (HyperLogLog++)."""
    return (_readings(spark, folder).filter(F.col("sensor_id").isNotNull())
            .withColumn("day", epoch_day(F.col("event_time")))
            .groupBy("project_guid", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("sensor_id", rsd).alias("active_sensors")))


def device_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: how far broker time trails event time, and readings
    stamped ahead of the broker, to spot clocks that are off."""
    return clock_skew(_readings(spark, folder))


def sensor_gaps_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and event day: readings and the longest silence."""
    return reporting_gaps(_readings(spark, folder))


# ---------------------------------------------------------------------------
# mark processed


def mark_processed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each markable message with ``doubles.processed`` set to true, through
    the marker registered as a named SQL function."""
    messages = once_per_message(read_table(spark, folder, "sensor_messages").select(
        "topic", "msg_partition", "msg_offset", "value"))
    return mark_processed(messages).select("msg_partition", "msg_offset", "result")


# ---------------------------------------------------------------------------
# feature topic


def feature_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Feature records decoded from the output topic."""
    return _readback(read_table(spark, folder, "feature_messages"))


def latest_features_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Serving table: each project's last-arrived feature record."""
    return latest_by_project(_readback(read_table(spark, folder, "feature_messages")))


# ---------------------------------------------------------------------------
# device records


def table_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The seven declared columns of every object device record."""
    return table_copy(read_table(spark, folder, "device_records"))


def sql_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Device records enriched in SQL by the registered feature extractor."""
    return sql_enrichment(read_table(spark, folder, "device_records"))


def project_feature_extractor(spark: SparkSession, folder: str) -> DataFrame:
    """The project's own extractor behind the enrichment hook: model
    features of every accepted device record, called by name from SQL."""
    return extract_device_features(read_table(spark, folder, "device_records"))


def static_data_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The relay's keyed branch: device records with their project's static
    profile, keyed by project."""
    return keyed_static_enrichment(read_table(spark, folder, "device_records"))


def enrichment_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of device records the enrichment cannot use."""
    return enrichment_rejects(read_table(spark, folder, "device_records")).select(
        "msg_partition", "msg_offset", "reason", "value")


# ---------------------------------------------------------------------------
# consumer positions


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and partition of its topic: restart position and
    lag behind the topic end."""
    offsets = read_table(spark, folder, "consumer_offsets").dropDuplicates(
        ["commit_time", "group_id", "topic", "topic_partition"])
    parts = []
    for group, (topic, table, without) in GROUPS.items():
        messages = read_table(spark, folder, table).select("msg_partition", "msg_offset")
        pos = start_positions(messages, offsets, group, topic, without)
        parts.append(pos.select(F.lit(group).alias("group_id"),
                                F.col("msg_partition").alias("topic_partition"),
                                "has_commit", "start_offset", "end_offset",
                                (F.col("end_offset") - F.col("start_offset")).alias("lag")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor messages from the feature-extraction group's position on."""
    messages = read_table(spark, folder, "sensor_messages")
    offsets = read_table(spark, folder, "consumer_offsets")
    starts = start_positions(messages, offsets, "feature-extraction", "sensor.raw", "earliest")
    rows = from_positions(messages, starts)
    return once_per_message(rows.select("topic", "msg_partition", "msg_offset", "msg_time",
                                        "msg_key", "value")).drop("topic")


def checkpointed_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Typed device records the relay copies from the inference-relay
    group's position (partitions without a commit start at their end)."""
    messages = read_table(spark, folder, "device_records")
    offsets = read_table(spark, folder, "consumer_offsets")
    starts = start_positions(messages, offsets, "inference-relay", "device.raw", "latest")
    rows = device_table(from_positions(messages, starts)).filter("parsed")
    return once_per_message(rows.select(
        "topic", "msg_partition", "msg_offset", "projectGuid", "sensorId", "timestamp",
        "doubles")).drop("topic")


# ---------------------------------------------------------------------------
# protobuf


def _proto_readings(spark: SparkSession, folder: str) -> DataFrame:
    messages = once_per_message(read_table(spark, folder, "proto_messages").select(
        "topic", "msg_partition", "msg_offset", "msg_time", "payload"))
    return decode_payloads(messages)


def proto_readings_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Protobuf readings decoded into reading rows."""
    return _proto_readings(spark, folder).filter("parsed").select(
        "msg_partition", "msg_offset", "project_guid", "data_id", "timestamp", "doubles")


def proto_readings_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted JSON readings encoded as canonical protobuf readings."""
    readings = _readings(spark, folder, extra=("value",))
    doubles = F.try_variant_get(parse_json_object(F.col("value")), "$.doubles",
                                "map<string,variant>")
    numeric = F.transform_values(
        F.map_filter(doubles, lambda k, v: F.coalesce(F.regexp_like(
            F.schema_of_variant(v),
            F.lit(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$")),
            F.lit(False))),
        lambda k, v: F.try_variant_get(v, "$", "double"))
    payload = encode_payload(F.col("project_guid"), F.col("id"), F.col("timestamp"), numeric)
    return readings.select("msg_partition", "msg_offset", payload.alias("payload"))


def trailing_features_proto(spark: SparkSession, folder: str) -> DataFrame:
    """Per-project trailing features encoded as protobuf feature records."""
    feats = trailing_features_by_project(spark, folder)
    entries = F.create_map(F.lit("average_humidity"), F.col("average_humidity"),
                           F.lit("average_temperature"), F.col("average_temperature"))
    payload = encode_payload(F.col("project_guid"), F.col("id"), F.col("timestamp"), entries)
    return feats.select("msg_partition", "msg_offset", payload.alias("payload"))


def proto_trailing_features(spark: SparkSession, folder: str) -> DataFrame:
    """30 s arrival-order trailing means from protobuf readings per project."""
    decoded = _proto_readings(spark, folder).filter("parsed")
    used = (decoded
            .withColumn("event_time", parse_event_time(F.col("timestamp")))
            .withColumn("temperature", F.element_at("doubles", F.lit("temperature")))
            .withColumn("humidity", F.element_at("doubles", F.lit("humidity")))
            .filter(F.col("event_time").isNotNull()
                    & F.map_contains_key("doubles", F.lit("temperature"))
                    & F.map_contains_key("doubles", F.lit("humidity"))))
    payload = ["msg_partition", "msg_offset", "project_guid", "data_id", "timestamp"]
    out = arrival_trailing_mean(used, ["project_guid"], TRAILING_SECONDS, ARRIVAL_ORDER,
                                _arrival_seconds(), payload=payload)
    return _rounded(out).select(*payload, "average_temperature", "average_humidity")
