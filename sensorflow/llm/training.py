"""Bounded samples of labelled rows for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``rows`` labelled documents.

    The sample is the rows whose hashed ids come first, so it is the same on
    every run.  Its ids are broadcast: ``rows`` bounds them.  Null texts count
    as empty; rows without an id or a label are left out.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
