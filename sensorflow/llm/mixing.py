"""Mix the sources of a corpus to target weights.

Each document gets a pseudo-random key.  In key order, a source gives its
documents until its budget is reached: whole passes first if the budget
exceeds the source, then the documents before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.totals import settled, with_total_before

BLOCK_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, passes: float) -> DataFrame:
    """Add ``target`` to a table of sources (``unnamed``, ``name``, ``source_size``).

    Sources in order of name, the unnamed one last, take the ``weights`` in
    turn and divide ``share`` of all sizes.  No target exceeds ``passes``
    times its source; what is over goes to the others by weight.  That is the
    level at which sources fill up in order of size for their weight, which
    running totals over the sources give directly.
    """
    place = F.row_number().over(Window.orderBy("unnamed", "name")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "unnamed", "name").rowsBetween(
        Window.unboundedPreceding, -1)
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(passes)))
            .withColumn("_left", F.sum("source_size").over(everything) * share
                        - F.coalesce(F.sum("most").over(filling), F.lit(0.0)))
            .withColumn("_weights", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.col("_weights"))
            .withColumn("_full", F.col("most") <= F.col("_level") * F.col("weight"))
            # the level that holds for every source that does not fill up
            .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct(
                F.col("most") / F.col("weight"), "unnamed", "name", F.col("_level").alias("level")))).over(
                    everything)["level"])
            .withColumn("target", F.when(F.col("_full"), F.col("most")).otherwise(
                F.col("_level") * F.col("weight")))
            .select("unnamed", "name", "source_size", "target"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, passes: float = 2.0,
        seed: int = 11) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``
    of every document.

    ``taken`` counts the words the mix takes from a document, repeats
    included.  The taken words of a source sum to its target, rounded: the
    document at the cut gives its first words only.  Documents without words
    give 0.  Repeated ids are documents of their own.  The order depends on
    ids, texts and ``seed`` alone, so reruns agree.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settled(docs.select(
        "doc_id", F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"),
        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", text, F.lit(seed)).alias("key"),
    )).withColumn("block", F.shiftrightunsigned("key", 64 - BLOCK_BITS).cast("int"))
    sizes = rows.groupBy("unnamed", "name").agg(F.sum("size").alias("source_size"))
    ordered = with_total_before(rows, "size", ["unnamed", "name"], "block",
                                [F.shiftrightunsigned("key", 1), "key", "doc_id"], "before")
    budget = F.round("target").cast("long")
    full = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = F.least(F.greatest(budget - full * F.col("source_size") - F.col("before"), F.lit(0)), F.col("size"))
    return (ordered.join(source_targets(sizes, weights, share, passes), ["unnamed", "name"])
            .select("doc_id", F.when(~F.col("unnamed"), F.col("name")).alias("source"), "size", "source_size",
                    "target", (full * F.col("size") + rest).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, passes: float = 2.0,
                    key: str = "doc_id") -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row for each time that the
    mix takes a document.

    The document at a source's cut stays whole, so a source may exceed its
    target by less than one document.  Documents that the mix leaves out, and
    those without words, have no row.  ``key`` is a column that tells all rows
    apart; where ids may be null or repeat, it is another one.
    """
    plan = mix(docs.withColumn("doc_id", F.col(key)), weights, share, passes).where(F.col("taken") > 0)
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = plan.select(F.col("doc_id").alias("_taken"), F.explode(F.sequence(F.lit(1), times)).alias("_copy"))
    return docs.join(copies, docs[key] == copies["_taken"]).select(*[docs[c] for c in docs.columns])
