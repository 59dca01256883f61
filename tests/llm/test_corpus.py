"""Corpus operators on small made-up rows, against brute force where there is one."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import (dedup, leaks, mixing, neighbours, passages, quality, suffixes, tokens, toxicity, urls)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _times int, key string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def documents(spark, texts, sources=None):
    """A table with columns whose names operators might use themselves."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame(
        [(k, text, None, source, None, 7, "x") for k, (text, source) in enumerate(zip(texts, sources))], COLUMNS)


def odd_texts():
    words = [f"w{k}" for k in range(400)]
    rng = random.Random(1)
    prose = " ".join(rng.choices(words, k=300))
    return [prose, None, "", " \n", prose, prose + " tail of another kind", "ab " * 900, "é" * 130 + prose[:120],
            " ".join(rng.choices(words, k=60_000)), "\x00\x01 \U0001f600 \u0130stanbul, \u03a3\u03a3. don't e\u0301t\u00e9. ... a., I'll 's", prose[400:900] + prose[400:900]]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return documents(spark, odd_texts()).unionAll(documents(spark, odd_texts()[:2])).unionAll(
        documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))


@pytest.fixture(scope="module")
def nothing(spark):
    return documents(spark, ["x"]).limit(0)


def test_quality_and_toxicity_hold_out(spark):
    rng = random.Random(3)
    fine = [f"{a}{b}" for a in ("ta", "lo", "mi", "re") for b in ("na", "son", "ver", "tik")]
    rows = []
    for label in (0, 1) * 150:
        text = rng.choices(fine, k=40)
        if label:
            text[rng.randrange(40)] = "blort" + rng.choice(fine)
        rows.append((" ".join(text) + ("!! ##" * 9 if label else ""), label))
    train, test = (spark.createDataFrame(part, "text string, label int") for part in (rows[:200], rows[200:]))
    for score in (quality.quality_score(F.col("text"), quality.fit(train)),
                  toxicity.toxicity_score(F.col("text"), toxicity.fit(train))):
        found = test.select("label", score.alias("score")).collect()
        assert np.mean([(row.score >= 0.5) == row.label for row in found]) > 0.95


def test_scores_without_labels_or_text(spark, odd_documents):
    none = spark.createDataFrame([], "text string, label int")
    one = spark.createDataFrame([("a b", 0)], "text string, label int")
    for labelled in (none, one):
        scores = odd_documents.select(toxicity.toxicity_score(F.col("text"), toxicity.fit(labelled)),
                                      quality.quality_score(F.col("text"), quality.fit(labelled))).collect()
        assert len(scores) == 14 and all(0 <= a < 1e-6 and 0 <= b <= 1 for a, b in scores)


def test_mix_meets_targets_and_repeats(spark, odd_documents, nothing):
    rng = random.Random(5)
    texts = ["a " * rng.randrange(1, 30) for _ in range(400)]
    docs = documents(spark, texts, [rng.choice(["a", "b", "b", "b", None]) for _ in texts])
    rows = mixing.mix(docs, [3.0, 1.0, 2.0]).collect()
    assert rows and sorted(rows) == sorted(mixing.mix(docs, [3.0, 1.0, 2.0]).collect())
    for source in ("a", "b", None):
        own = [row for row in rows if row.source == source]
        assert sum(row["size"] for row in own) == own[0].source_size
        assert abs(sum(row.taken for row in own) - own[0].target) <= 0.5
        assert own[0].target <= 2 * own[0].source_size
    mixed = mixing.mixed_documents(docs, [3.0, 1.0, 2.0])
    assert mixed.columns == docs.columns
    times = {row.doc_id: row["count"] for row in mixed.groupBy("doc_id").count().collect()}
    assert all(times.get(row.doc_id, 0) == -(-row.taken // row["size"]) for row in rows)
    assert mixing.mix(odd_documents, [1.0]).count() == 14 and mixing.mix(nothing, [1.0]).count() == 0


def test_token_files_round_trip(spark, odd_documents, nothing, tmp_path):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(TOKENIZER)
    tokens.write_tokens(documents(spark, odd_texts()), str(tmp_path / "files"), TOKENIZER, 2)
    start = 0
    for row, text in zip(tokens.token_index(spark, str(tmp_path / "files")).orderBy("doc_id").collect(), odd_texts()):
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for name, docs, count in (("odd", odd_documents, 14), ("none", nothing, 0)):
        tokens.write_tokens(docs, str(tmp_path / name), TOKENIZER, 2)
        assert tokens.token_index(spark, str(tmp_path / name)).count() == count


def test_length_histogram(spark, odd_documents, nothing):
    lengths = [row[0] for row in odd_documents.select(tokens.token_count(F.col("text"), TOKENIZER)).collect()]
    rows = tokens.length_histogram(odd_documents, TOKENIZER, block=7).collect()
    assert [row.length for row in sorted(rows)] == sorted(set(lengths))
    for row in rows:
        assert row.at_least == sum(n >= row.length for n in lengths)
        assert row.tokens_at_least == sum(n for n in lengths if n >= row.length)
        assert row.tokens_if_cut == sum(min(n, row.length) for n in lengths)
    assert tokens.length_histogram(nothing, TOKENIZER).count() == 0


def test_suffix_array_order():
    rng = np.random.default_rng(0)
    for count, kinds in ((1, 2), (60, 2), (2000, 3), (2000, 200)):
        text = np.append(rng.integers(0, kinds, count), [suffixes.GAP] * 9).astype(np.uint8)
        words = suffixes.eight_bytes(text)
        wanted = rng.random(len(words)) < 0.7
        order = suffixes.suffix_array(text, words, 100, wanted)
        parts = [text.tobytes()[: len(words)][at : at + 100] for at in order]
        assert sorted(order) == list(np.flatnonzero(wanted)) and parts == sorted(parts)


@pytest.mark.parametrize("crowd", [1, 8000])
def test_repeated_passages_like_brute_force(spark, odd_documents, nothing, crowd):
    texts = [text for text in odd_texts() if len(text or "") < 10_000]
    seen, wanted = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            gone[at : at + 100] |= part in seen
            seen.add(part)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        wanted.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    rows = passages.remove_repeats(documents(spark, texts), crowd=crowd).drop("kept").orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in rows] == wanted
    if crowd > 1:
        assert passages.remove_repeats(odd_documents).count() >= 14
        assert passages.remove_repeats(nothing).count() == 0


def test_repeated_passages_leave_no_shuffle_files(spark):
    """Finished steps free their disk before the last one needs it."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return set(re.findall(r"shuffle_\d+", files.getAllBlocks().mkString(" ")))

    before = shuffles()
    prose = odd_texts()[0]
    removed = passages.remove_repeats(documents(spark, [prose, "a " + prose, "b " + prose[50:]]))
    limit = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < limit:
        time.sleep(0.1)
    assert not shuffles() - before
    assert [row.n_removed > 0 for row in removed.orderBy("doc_id").collect()] == [False, True, True]


def test_near_duplicates(spark, odd_documents, nothing):
    rng = random.Random(9)
    originals = [[f"v{rng.randrange(5000)}" for _ in range(200)] for _ in range(30)]
    texts = [" ".join(words) for words in originals]
    for words in originals[:20]:
        edited = list(words)
        edited[rng.randrange(200)] = "changed"
        del edited[rng.randrange(200)]
        texts.append(" ".join(edited).upper())
    texts += [" ".join(words[:60] + other[60:]) for words, other in zip(originals[:9], originals[10:19])]
    groups = {row.doc_id: row.group for row in dedup.near_duplicates(documents(spark, texts)).collect()}
    assert groups == {k: k - 30 if 30 <= k < 50 else k for k in range(len(texts))}
    odd = dedup.near_duplicates(odd_documents).collect()
    assert len(odd) == 14 and {row.doc_id: row.group for row in odd}[4] == 0
    assert dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("block", [dedup.BLOCK, 20_000])
def test_near_duplicates_of_a_large_family(spark, block):
    """Copies with edits of their own, without their original."""
    rng = random.Random(11)
    original = [f"v{rng.randrange(5000)}" for _ in range(300)]
    texts = []
    for copy in range(600):
        words = list(original)
        for at in rng.sample(range(300), 4):
            words[at] = f"c{copy}e{at}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{rng.randrange(5000)}" for _ in range(300)) for _ in range(5)]
    groups = {row.doc_id: row.group for row in dedup.near_duplicates(documents(spark, texts), block=block).collect()}
    assert groups == {k: 0 if k < 600 else k for k in range(605)}


def test_benchmark_leaks(spark, odd_documents, nothing):
    rng = random.Random(2)
    items = [" ".join(f"q{rng.randrange(900)}" for _ in range(rng.randrange(12, 50))) for _ in range(30)]
    around = " ".join(f"x{rng.randrange(900)}" for _ in range(80))
    texts = []
    for item in items:
        words = item.split()
        words[5] = "other"
        texts += [f"{around} {item.upper()}. {around}", f"{around} {' '.join(words)} {around}", around]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "the end")], "item_id long, text string")
    found = {(row.doc_id, row.item_id, row.edits) for row in leaks.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(3 * k + e, k, e) for k in range(30) for e in (0, 1)}
    assert leaks.find_leaks(odd_documents, benchmark).count() == leaks.find_leaks(nothing, benchmark).count() == 0
    assert leaks.find_leaks(odd_documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [20, 60, 200, 400])
def test_benchmark_leaks_with_all_allowed_edits(size):
    rng = random.Random(size)
    items = [[f"q{rng.randrange(900)}" for _ in range(size)] for _ in range(40)]
    texts = []
    for item in items:
        words = [[word] for word in item]
        for at in rng.sample(range(size), size // 5):
            words[at] = rng.choice([["other"], [], ["more", item[at]]])
        around = [f"x{rng.randrange(900)}" for _ in range(80)]
        texts.append(" ".join(around + sum(words, []) + around))
    index = leaks.ItemIndex.of(list(range(40)), [" ".join(item) for item in items], 0.8)
    text, item, first, edits = index.find(texts)
    assert list(text) == list(item) == list(range(40))
    assert (abs(first - 80) <= size // 5).all() and (edits <= size // 5).all()


def test_vector_search_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 24))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    bad = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] + [1.0] * 23), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0 or vec_id > 9000"), 10, 700, 25).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    right = sum(row.vec_id in np.argsort(-scores[row.query_id])[:10] for row in found)
    assert len(found) == 600 and right >= 540
    assert all(abs(row.score - scores[row.query_id, row.vec_id]) < 1e-9 for row in found)
    few = neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0"), 10).collect()
    assert sorted(row.vec_id for row in few) == [1, 2]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = [urls.Rule("org/", "allow"), urls.Rule("example.org/es/", "block")]
    pages = spark.createDataFrame([
        (1, "https://A.Example.ORG/es/1?x"), (2, "http://b.org/"), (3, None), (4, "no host"), (5, "http://casino.net/a#b"),
        (6, "http://garden.net?q=a://b/c"), (7, "http://notexample.org")], "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{name}{k}.com/", label) for k in range(9)
                                      for name, label in (("casino", 1), ("garden", 0))], "url string, label int")
    rows = {row.page_id: tuple(row)[1:5] for row in urls.judge(pages, labelled, rules).collect()}
    assert rows[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[2] == ("b.org", "/", "org/", "allow")
    assert rows[3][:3] == rows[4][:3] == ("", "", None)
    assert rows[5] == ("casino.net", "/a", None, "block") and rows[6] == ("garden.net", "", None, "allow")
    assert rows[7][:3] == ("notexample.org", "", None)
