"""Stages of the corpus pipeline on rows whose ids are null or repeat."""

import random

import corpus_pipeline
from sensorflow.llm import dedup


def made_up_text(seed):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(60))


def test_stages_tell_rows_with_null_or_repeated_ids_apart(spark, tmp_path):
    a, b, c, item = map(made_up_text, range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (7, c), (5, c), (7, item), (None, f"{c} {item}"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    unique = [(1, a), (None, b), (5, c), (7, item), (None, f"{c} {item}"), (9, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(unique, key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([row for row in rows if item not in (row[1] or "")], key=str)


def test_near_duplicates_send_no_filters_of_whole_tables_to_one_task(spark, tmp_path, monkeypatch):
    rows = [(7 * copy + family, f"{made_up_text(family)} w{copy}") for family in range(7) for copy in range(6)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    plans, settled = [], dedup.settled

    def noted(table):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return settled(table)

    monkeypatch.setattr(dedup, "settled", noted)
    groups = dedup.near_duplicates(spark.read.parquet(str(tmp_path / "documents"))).collect()
    assert {tuple(row) for row in groups} == {(number, number % 7) for number, _ in rows}
    assert plans and not [plan for plan in plans if "bloom_filter_agg" in plan]
