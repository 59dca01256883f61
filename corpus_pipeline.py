"""Prepare a corpus for language-model training, stage by stage.

``run`` takes the documents of a folder through all stages.  Each stage works
on what the one before it kept, and its result is written as Parquet before
the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import dedup, leaks, mixing, tokens, toxicity
from sensorflow.llm.totals import brief_shuffles
from sensorflow.llm.training import labelled_texts
from sensorflow.session import bound_workers, make_importable, scratch_path

TOXIC = 0.3
LABELLED_ROWS = 20_000
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row's own: ids may be null or repeat.

    The rows are written once, so that later steps see the same numbers.
    """
    path = scratch_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that a model trained on the folder's labels finds clean."""
    bound_workers(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(labelled_texts(docs, labels, "toxic", LABELLED_ROWS))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    least id; null comes last."""
    bound_workers(spark)
    rows = numbered(spark, docs)
    with brief_shuffles(spark):
        groups = dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = (groups.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row").groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("first")))
    return rows.join(kept.select("first._row"), "_row", "left_semi").drop("_row")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    bound_workers(spark)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = numbered(spark, docs)
    found = leaks.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their weights."""
    bound_workers(spark)
    return mixing.mixed_documents(numbered(spark, docs), SOURCE_WEIGHTS, key="_row").drop("_row")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the training files; return where each document lies in them."""
    bound_workers(spark)
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT)
    return tokens.token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; return the last result."""
    make_importable(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
