"""Corpus jobs over a folder of tables, one function each.

Every job takes the session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import (audit, clusters, dedup, leaks, lines, mixing, neighbours, passages, quality, tokens,
                            toxicity, urls)
from sensorflow.llm.training import labelled_texts
from sensorflow.llm.urllabels import labelled_urls
from sensorflow.session import bound_workers, make_importable, scratch_path

QUALITY_SAMPLE = 6_000
TOXICITY_SAMPLE = 20_000
MIX_WEIGHTS = [3.0, 1.0, 2.0]
END_OF_TEXT = 2
URL_RULES = [urls.Rule("org/", "allow"), urls.Rule("example.org/es/", "block"), urls.Rule("example.org/en/1", "block"),
             urls.Rule("com/fr/", "allow"), urls.Rule("com/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    make_importable(spark)
    bound_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model that has not seen a third
    of the labels (``held_out``), which are left for measuring it."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    model = quality.fit(labelled_texts(docs, labels, "quality", QUALITY_SAMPLE))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The toxicity model, trained without the fold that measures it."""
    labels = _table(spark, folder, "labels").where(_fold(4) != 2)
    return toxicity.fit(labelled_texts(_table(spark, folder, "documents"), labels, "toxic", TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels
    (``held_out``) is left for measuring the model."""
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, folder))
    return (_table(spark, folder, "documents")
            .select("doc_id", (_fold(4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, with sources weighted 3, 1 and 2 in turn."""
    return mixing.mix(_table(spark, folder, "documents"), MIX_WEIGHTS).drop("source")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids and read back where each document lies."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(_table(spark, folder, "documents"), path, _tokenizer(), END_OF_TEXT)
    return tokens.token_index(spark, path)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    return tokens.length_histogram(_table(spark, folder, "documents"), _tokenizer())


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 100 bytes or more that
    an earlier one holds."""
    return passages.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return dedup.near_duplicates(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are still worth keeping without the lines that are no prose."""
    return lines.clean_lines(_table(spark, folder, "documents")).drop("text")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return audit.audit(audit.failure_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with distances in whole numbers."""
    return clusters.cluster(_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by its host's name."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, label int")
    return urls.judge(_table(spark, folder, "pages"), labelled, URL_RULES)
