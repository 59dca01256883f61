"""Protobuf-encoded readings and feature records as tables.

``decode_readings`` turns a table of binary payloads into reading rows (and
flags payloads that do not parse, for quarantine); ``encode_readings`` and
``encode_features`` do the inverse.  Decoding and encoding run per Arrow
batch inside the tasks that read the table, so they scale with its
partitions and never pass through one task.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from sensorflow.functions.protowire import WireError, decode_message, encode_message

DECODED_FIELDS = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("project_guid", T.StringType()),
    T.StructField("data_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("entries", T.MapType(T.StringType(), T.DoubleType())),
])


@arrow_udf(DECODED_FIELDS)
def _decode(payloads: pa.Array) -> pa.Array:
    rows = []
    for payload in payloads.to_pylist():
        try:
            row = decode_message(payload) if payload is not None else None
        except WireError:
            row = None
        rows.append((row is not None, *(row or (None,) * 4)))
    parsed, guid, data_id, stamp, entries = zip(*rows) if rows else ((),) * 5
    # Arrow maps keep NaN, which pandas would turn into null
    pairs = [None if entry is None else list(entry.items()) for entry in entries]
    return pa.StructArray.from_arrays(
        [pa.array(parsed, pa.bool_()), pa.array(guid, pa.string()), pa.array(data_id, pa.string()),
         pa.array(stamp, pa.string()), pa.array(pairs, pa.map_(pa.string(), pa.float64()))],
        names=DECODED_FIELDS.names)


@pandas_udf(T.BinaryType())
def _encode(pg: pd.Series, did: pd.Series, ts: pd.Series, entries: pd.Series) -> pd.Series:
    out = []
    for a, b, c, m in zip(pg, did, ts, entries):
        pairs = dict(m) if m is not None else {}
        out.append(encode_message(a, b, c, pairs))
    return pd.Series(out, dtype=object)


def decode_payloads(messages: DataFrame, map_name: str = "doubles") -> DataFrame:
    """Messages with the decoded fields; ``parsed`` is false for payloads
    that are null or malformed."""
    d = _decode(F.col("payload"))
    return messages.withColumn("__d", d).select(
        *[c for c in messages.columns], F.col("__d.parsed").alias("parsed"),
        F.col("__d.project_guid").alias("project_guid"),
        F.col("__d.data_id").alias("data_id"),
        F.col("__d.timestamp").alias("timestamp"),
        F.col("__d.entries").alias(map_name))


def encode_payload(project_guid: Column, data_id: Column, timestamp: Column,
                   entries: Column) -> Column:
    """Canonical proto3 bytes of a reading or feature record."""
    return _encode(project_guid, data_id, timestamp, entries)
