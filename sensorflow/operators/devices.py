"""Device records: the seven-column table view, SQL enrichment through a
registered feature extractor, and its quarantine.

A device record body is a JSON object with camelCase ``projectGuid``,
``sensorId``, ``timestamp`` and ``doubles`` (a string holding JSON text of
an object of numbers) and optional ``strings``, ``integers`` and ``labels``
(each JSON text).  Every declared column is exposed as text: a string as
sent, any other value as its JSON text, null when absent or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.jsonfields import (json_kind, json_text,
                                             parse_json_object)
from sensorflow.operators.keys import with_computed
from sensorflow.sources.topics import once_per_message

DECLARED_COLUMNS = ["projectGuid", "sensorId", "timestamp", "doubles",
                    "strings", "integers", "labels"]

ENRICH_REASONS = ["not_json", "doubles_missing", "doubles_not_text",
                  "doubles_bad_text", "doubles_not_numeric"]

# JSON number type names reported for variant values.
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# SQL body of the project's feature extractor: the total of the measurement
# values in a ``doubles`` JSON text (0 for an empty object).  The rounding
# errors of the additions are added up as well.
TOTAL_EXTRACTOR_SQL = """aggregate(
  map_values(try_variant_get(try_parse_json(doubles), '$', 'map<string,double>')),
  named_struct('sum', 0D, 'error', 0D),
  (total, x) -> named_struct(
    'sum', total.sum + x,
    'error', total.error + (total.sum - ((total.sum + x) - ((total.sum + x) - total.sum)))
             + (x - ((total.sum + x) - total.sum))),
  total -> total.sum + total.error)"""


def device_table(messages: DataFrame) -> DataFrame:
    """Messages with an object body as rows of the seven declared string
    columns; ``parsed`` is false for the rest (the quarantine)."""
    return with_computed(messages, __doc=parse_json_object(F.col("value"))).select(
        "topic", "msg_partition", "msg_offset", "msg_time", "value",
        F.col("__doc").isNotNull().alias("parsed"),
        *[json_text(F.col("__doc"), f"$.{c}").alias(c) for c in DECLARED_COLUMNS])


def table_copy(messages: DataFrame) -> DataFrame:
    """The seven-column projection of every object message, each once."""
    rows = device_table(messages).filter("parsed")
    return once_per_message(rows.select("topic", "msg_partition", "msg_offset",
                                        *DECLARED_COLUMNS)).drop("topic")


def enrichment_reason(messages: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Device messages with the declared columns and ``reason`` (null when the
    enrichment accepts), from one parse of the body and one of ``doubles``.

    ``keep_parsed`` adds both, as ``__doc`` and ``__inner``."""
    doc = F.col("__doc")
    kind = json_kind(doc, "$.doubles")
    inner = parse_json_object(F.try_variant_get(doc, "$.doubles", "string"))
    all_numbers = F.forall(
        F.map_values(F.try_variant_get(F.col("__inner"), "$", "map<string,variant>")),
        lambda x: F.coalesce(F.regexp_like(F.schema_of_variant(x), F.lit(_NUMBER_KIND)),
                             F.lit(False)))
    reason = (F.when(doc.isNull(), F.lit("not_json"))
              .when(kind.isNull() | (kind == "VOID"), F.lit("doubles_missing"))
              .when(kind != "STRING", F.lit("doubles_not_text"))
              .when(F.col("__inner").isNull(), F.lit("doubles_bad_text"))
              .when(~all_numbers, F.lit("doubles_not_numeric")))
    parsed = with_computed(with_computed(messages, __doc=parse_json_object(F.col("value"))), __inner=inner)
    checked = with_computed(parsed, reason=reason)
    return checked.select(*messages.columns, *[json_text(doc, f"$.{c}").alias(c) for c in DECLARED_COLUMNS], "reason",
                          *["__doc", "__inner"] * keep_parsed)


def enrichment_rejects(messages: DataFrame) -> DataFrame:
    """Device messages the enrichment cannot use, each once, with a reason."""
    checked = enrichment_reason(messages).select("topic", "msg_partition", "msg_offset", "reason", "value")
    return once_per_message(checked).filter(F.col("reason").isNotNull()).drop("topic")


def accepted_records(messages: DataFrame) -> DataFrame:
    """Device messages the enrichment accepts, each once, as declared columns."""
    checked = enrichment_reason(messages).select("topic", "msg_partition", "msg_offset", "reason", *DECLARED_COLUMNS)
    return once_per_message(checked).filter(F.col("reason").isNull()).drop("topic", "reason")


def register_extractor(spark: SparkSession, name: str = "extract_features",
                       body_sql: str = TOTAL_EXTRACTOR_SQL,
                       returns: str = "DOUBLE") -> str:
    """Register a feature extractor over the ``doubles`` text by name.

    The default is the project's extractor, the total of the measurements.
    Any SQL expression over ``doubles`` can be registered instead; Python
    extractors are registered with ``spark.udf.register`` under the same
    name and called the same way.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(doubles STRING) "
              f"RETURNS {returns} RETURN {body_sql}")
    return name


def register_pandas_extractor(spark: SparkSession, fn, name: str = "extract_features",
                              returns: str = "string") -> str:
    """Register a Python feature extractor by name.

    ``fn(project_guid, sensor_id, timestamp, doubles)`` receives four pandas
    Series of text (one Arrow batch at a time) and returns a Series; SQL
    calls it as ``name(projectGuid, sensorId, timestamp, doubles)``.
    """
    from pyspark.sql.functions import pandas_udf
    spark.udf.register(name, pandas_udf(fn, returns))
    return name


def sql_enrichment(messages: DataFrame, view: str = "device_records_table",
                   extractor: str | None = None) -> DataFrame:
    """Run the enrichment as SQL over a named table of the declared columns:
    keep the identifying columns and add the extractor's ``total``."""
    spark = messages.sparkSession
    name = extractor or register_extractor(spark)
    accepted_records(messages).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT msg_partition, msg_offset, projectGuid, sensorId, timestamp, "
        f"{name}(doubles) AS total FROM {view}")


def enriched_sink_rows(enriched: DataFrame) -> DataFrame:
    """Sink rows of the enrichment: ``doubles`` replaced by ``{"total": x}``."""
    return enriched.select(
        "msg_partition", "msg_offset", "projectGuid", "sensorId", "timestamp",
        F.to_json(F.struct(F.col("total").alias("total"))).alias("doubles"))


# SQL body of the project's device feature extractor: model features from a
# record's measurement, state and counter texts, as JSON text.
DEVICE_FEATURES_SQL = """to_json(named_struct(
  'power_w', try_variant_get(try_parse_json(doubles), '$.power_w', 'double'),
  'voltage', try_variant_get(try_parse_json(doubles), '$.voltage', 'double'),
  'vibration', try_variant_get(try_parse_json(doubles), '$.vibration', 'double'),
  'current_a', try_divide(try_variant_get(try_parse_json(doubles), '$.power_w', 'double'),
                          try_variant_get(try_parse_json(doubles), '$.voltage', 'double')),
  'log_vibration', ln(1 + greatest(try_variant_get(try_parse_json(doubles), '$.vibration', 'double'), 0D)),
  'state', lower(trim(try_variant_get(try_parse_json(strings), '$.state', 'string'))),
  'cycles', try_variant_get(try_parse_json(integers), '$.cycles', 'bigint')))"""


def register_device_features(spark: SparkSession, name: str = "device_features") -> str:
    """Register the project's feature extractor: measurements, derived current
    and log vibration, normalised state text and the cycle counter."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(doubles STRING, strings STRING, "
              f"integers STRING) RETURNS STRING RETURN {DEVICE_FEATURES_SQL}")
    return name


def extract_device_features(messages: DataFrame, view: str = "device_feature_input") -> DataFrame:
    """Per accepted device record, the extractor's features as JSON text,
    computed in SQL through the registered function."""
    spark = messages.sparkSession
    name = register_device_features(spark)
    accepted_records(messages).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT msg_partition, msg_offset, projectGuid, sensorId, timestamp, "
        f"{name}(doubles, strings, integers) AS features FROM {view}")


def project_profiles(table: DataFrame) -> DataFrame:
    """Static data per project, derived from its device records: devices,
    records, first and last event time text, and devices with a label."""
    return table.groupBy("projectGuid").agg(
        F.approx_count_distinct("sensorId", 0.01).alias("project_devices"),
        F.count(F.lit(1)).alias("project_records"),
        F.min("timestamp").alias("project_first_seen"),
        F.max("timestamp").alias("project_last_seen"),
        F.approx_count_distinct(F.when(F.col("labels").isNotNull(), F.col("sensorId")), 0.01)
        .alias("project_labelled_devices"))


def keyed_static_enrichment(messages: DataFrame) -> DataFrame:
    """The relay's keyed branch: each typed device record joined with its
    project's static profile and keyed by project for inference.

    Profiles hold one row per project; adaptive execution broadcasts them
    when small and shuffles otherwise, and the skew-join split keeps a hot
    project from landing in one task.
    """
    from sensorflow.operators.keys import join_null_safe
    table = table_copy(messages)
    enriched = join_null_safe(table, project_profiles(table), ["projectGuid"], how="left")
    return enriched.select(
        "msg_partition", "msg_offset", F.col("projectGuid").alias("key"), "projectGuid",
        "sensorId", "timestamp", "doubles", "project_devices", "project_records",
        "project_first_seen", "project_last_seen", "project_labelled_devices")
