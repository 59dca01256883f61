"""Decode and validate raw sensor messages into typed readings.

A message is accepted when its body (after optional leading white space)
is a JSON object whose ``timestamp`` is whole-second UTC text
(see :mod:`sensorflow.functions.eventtime`) and whose ``doubles`` object
holds JSON numbers under ``temperature`` and ``humidity``.  Every other
message is rejected with the first reason that applies:

``not_json``
    null, empty, unparseable, or not an object;
``bad_timestamp``
    timestamp absent, null, not a string, or not of the accepted form;
``bad_temperature``
    ``doubles`` absent or not an object, or temperature not a JSON number;
``bad_humidity``
    humidity not a JSON number.

The body is parsed once into a variant; fields are typed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.eventtime import parse_event_time
from sensorflow.functions.jsonfields import (is_json_number, json_kind,
                                             json_text, parse_json_object)
from sensorflow.operators.keys import with_computed
from sensorflow.sources.topics import once_per_message

REASONS = ["not_json", "bad_timestamp", "bad_temperature", "bad_humidity"]

READING_COLUMNS = ["msg_partition", "msg_offset", "project_guid", "id",
                   "timestamp", "event_time", "temperature", "humidity",
                   "sensor_id"]


def check_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed body ``doc`` and rejection ``reason``."""
    ts_ok = parse_event_time(F.try_variant_get(F.col("doc"), "$.timestamp", "string"))
    ts_is_text = json_kind(F.col("doc"), "$.timestamp") == "STRING"
    reason = (F.when(F.col("doc").isNull(), F.lit("not_json"))
              .when(~F.coalesce(ts_is_text, F.lit(False)) | F.col("event_time").isNull(),
                    F.lit("bad_timestamp"))
              .when(~is_json_number(F.col("doc"), "$.doubles.temperature"),
                    F.lit("bad_temperature"))
              .when(~is_json_number(F.col("doc"), "$.doubles.humidity"),
                    F.lit("bad_humidity")))
    parsed = with_computed(messages, doc=parse_json_object(F.col("value")))
    return with_computed(with_computed(parsed, event_time=F.when(ts_is_text, ts_ok)), reason=reason)


def reading_fields(df: DataFrame) -> DataFrame:
    doc = F.col("doc")
    return df.select(
        "*",
        json_text(doc, "$.project_guid").alias("project_guid"),
        json_text(doc, "$.id").alias("id"),
        F.try_variant_get(doc, "$.timestamp", "string").alias("timestamp"),
        F.try_variant_get(doc, "$.doubles.temperature", "double").alias("temperature"),
        F.try_variant_get(doc, "$.doubles.humidity", "double").alias("humidity"),
        json_text(doc, "$.sensor_id").alias("sensor_id"),
        F.substring(F.col("value"), 1, 1).alias("group_key"),
    )


def decoded_messages(messages: DataFrame, extra: tuple[str, ...] = (),
                     keep_topic: bool = False) -> DataFrame:
    """Every message once with its ``reason`` and decoded reading fields.

    The body is parsed once per message.
    """
    fields = reading_fields(check_messages(messages))
    cols = READING_COLUMNS + ["msg_time", "group_key", "reason"] + list(extra)
    once = once_per_message(fields.select("topic", *dict.fromkeys(cols)))
    return once if keep_topic else once.drop("topic")


def accepted_readings(messages: DataFrame, extra: tuple[str, ...] = (),
                      keep_topic: bool = False, on_error: str = "reject") -> DataFrame:
    """One row per accepted message, each message once.

    Columns: :data:`READING_COLUMNS` plus ``msg_time`` (arrival) and
    ``group_key`` (first character of the raw body, the deployed job's key),
    and any ``extra`` message columns asked for (``value`` for jobs that
    rebuild the body).

    ``on_error="reject"`` leaves rejected messages out (see
    :func:`rejected_messages` for the quarantine); ``"fail"`` stops the job
    at the first rejected message, naming it and its reason.
    """
    decoded = decoded_messages(messages, extra, keep_topic)
    if on_error == "fail":
        message = F.concat(F.lit("rejected message: partition "),
                           F.col("msg_partition").cast("string"), F.lit(" offset "),
                           F.col("msg_offset").cast("string"), F.lit(": "), F.col("reason"))
        decoded = decoded.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)))
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per rejected message: partition, offset, reason and body."""
    checked = check_messages(messages).select(
        "topic", "msg_partition", "msg_offset", "reason", "value")
    return once_per_message(checked).filter(F.col("reason").isNotNull()).drop("topic")


def quality_by_project_day(messages: DataFrame) -> DataFrame:
    """Daily message, acceptance and rejection-reason counts per project.

    ``day`` is the UTC date of the broker time; ``project_guid`` is the
    text of a string ``project_guid`` in an object body, else null.
    """
    checked = check_messages(messages)
    pg = F.when(json_kind(F.col("doc"), "$.project_guid") == "STRING",
                F.try_variant_get(F.col("doc"), "$.project_guid", "string"))
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("msg_time")) / F.lit(86400)).cast("int"))
    narrow = once_per_message(checked.select(
        "topic", "msg_partition", "msg_offset", pg.alias("project_guid"),
        day.alias("day"), F.col("reason")))
    counts = [F.count(F.lit(1)).alias("messages"),
              F.count_if(F.col("reason").isNull()).alias("accepted")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return narrow.groupBy("project_guid", "day").agg(*counts)
