"""Model jobs over device records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.classifier import FEATURES, device_features, fault_scores, train_fault_model
from sensorflow.operators.devices import enrichment_reason
from sensorflow.sources.topics import once_per_message, read_table


def accepted_device_records(spark: SparkSession, folder: str) -> DataFrame:
    """Device records the SQL enrichment accepts, each message once."""
    records = read_table(spark, folder, "device_records")
    accepted = enrichment_reason(records).filter(F.col("reason").isNull())
    return once_per_message(accepted.select("topic", "msg_partition", "msg_offset",
                                            "msg_time", "value")).drop("topic")


def featured_device_records(messages: DataFrame) -> DataFrame:
    """Model features and label of the accepted ones among device messages,
    each once, without their bodies."""
    records = enrichment_reason(messages, keep_parsed=True)
    featured = device_features(records.filter(F.col("reason").isNull()))
    return once_per_message(featured.select("topic", "msg_partition", "msg_offset", "msg_time", *FEATURES, "label")).drop("topic")


def device_fault_classifier(spark: SparkSession, folder: str,
                            model_path: str | None = None) -> DataFrame:
    """Fault score for every accepted device record.

    Trains on labelled records whose offset is not a multiple of 5 (those
    are held out for evaluation), scores all accepted records, and saves the
    model to ``model_path`` when given, for the streaming scorer.
    """
    featured = featured_device_records(read_table(spark, folder, "device_records"))
    model = train_fault_model(featured.filter(F.col("msg_offset") % 5 != 0))
    if model_path:
        model.write().overwrite().save(model_path)
    return fault_scores(model, featured).select("msg_partition", "msg_offset", "fault_score")
