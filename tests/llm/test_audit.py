"""The filter audit against applying the filters one after another."""

import random
from itertools import permutations

import numpy as np

from sensorflow.llm import audit


def applied(rows, order):
    """What each step of an order does to ``(failed filters, good, toxic)`` rows."""
    for step, name in enumerate(order):
        before = set(order[:step])
        here = [row for row in rows if name in row[0] and not before & row[0]]
        yield {"step": step + 1, "kept": sum(not (before | {name}) & row[0] for row in rows), "removed": len(here),
               "redundant": sum(name in row[0] and bool(before & row[0]) for row in rows),
               "unique_fails": sum(row[0] == {name} for row in rows), "good_lost": sum(row[1] for row in here),
               "toxic_lost": sum(row[2] for row in here), "filter": name}


def test_every_step_of_every_order(spark):
    pick = random.Random(3)
    plain = " ".join(f"word{n}" for n in range(210))
    texts = [plain, plain + " $", "few words", "a " * 210, plain.upper(), "few words %", "", None, "A " * 300 + "&", plain + "é"]
    docs = [(n, pick.choice(texts), pick.choice(["web", "", None, "books"])) for n in pick.sample(range(500), 120)]
    labels = [(n, pick.choice([0, 1]), pick.choice([0, 1])) for n, _, _ in docs[::2]]
    marks = {n: (quality == 1, toxic == 1) for n, quality, toxic in labels}

    parts, seen = {}, set()
    for n, text, source in sorted(docs):
        text = text or ""
        words = text.split()
        failed = {name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), any(c in "#$%&*|" for c in text), text in seen)) if fails}
        seen.add(text)
        parts.setdefault(source or "", []).append((failed, *marks.get(n, (False, False))))

    counts = audit.failure_counts(
        spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, source string, quality string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(row.part, row.filter_order, row.step): row.asDict() for row in audit.audit(counts).collect()}
    assert len(found) == 120 * 5 * len(parts)
    for part, rows in parts.items():
        removed = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            for step in applied(rows, order):
                removed[step["filter"]] += step["removed"]
                row = found[part, order, step["step"]]
                assert step.items() <= row.items()
        assert all(row["shapley"] == removed[row["filter"]] for row in found.values() if row["part"] == part)


def test_orders_through_each_state():
    forward, backward = audit.lattice_orders(4)
    assert forward[0b0000] == backward[0b1111] == 1 and forward[0b1111] == backward[0] == 24
    assert forward[0b0101] == 2 and backward[0b0101] == 2 and forward[0b0111] == 6 and backward[0b0111] == 1


def test_repeated_rows_are_copies_and_empty_tables_have_no_parts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (None, "x", "s"), (None, "y", "s")], schema)
    counts = {row.failed: row.documents for row in audit.failure_counts(docs, labels).collect() if row.documents}
    assert counts == {0b00001: 2, 0b10001: 2}
    assert audit.audit(audit.failure_counts(spark.createDataFrame([], schema), labels)).count() == 0


def test_parts_without_failures():
    steps = audit.order_steps("AB", np.array([0]), np.array([[7, 3, 0]]))
    assert steps["kept"].tolist() == [7] * 4 and steps["removed"].sum() == 0
