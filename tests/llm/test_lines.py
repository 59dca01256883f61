"""Line-first cleaning.  All texts are made up for the tests."""

import random
import re

import pytest

from sensorflow.llm import lines

PROSE = "The river rises in the hills and meets the sea after a long way through the plain."
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("line, fault", [
    (PROSE, None), ("", None), ("  \t", None), ("He asked: “Why?”", None), ("雨が降る。", None),
    ("One sentence. And another that breaks off in the", None),
    ("Home | News | Sports | Weather", "navigation"), ("Read more", "navigation"), ("Shop » Shoes » Boots", "navigation"),
    ("All rights reserved.", "boilerplate"), ("We use cookies to improve this site.", "boilerplate"),
    ("red shoes size 42", "punctuation"), ("BUY!! NOW!! CHEAP!! SHOES!!", "punctuation"),
    ("the*** river%%% rises$$$ here.", "punctuation"),
])
def test_line_rules(line, fault):
    assert lines.line_fault(line) == fault


def expected_measures(text):
    words = WORDS.findall(text)
    runs = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
    repeated = {at + step for at, run in enumerate(runs) if runs.count(run) > 1 for step in range(3)}
    rows = [line for line in text.split("\n") if WORDS.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(line in rows[:at] for at, line in enumerate(rows)), "n_repeat_words": len(repeated)}


def test_measures_equal_plain_counts():
    pick = random.Random(4)
    texts = ["", "\n\n", "a a a a", "a b a b a b", "    \x1c x", "é*ü|\r\n|\r\n<b>"]
    texts += ["".join(pick.choice(["a", "b", "ç", "#", " ", " ", "\n", "\x0b", " "]) for _ in range(pick.randrange(90)))
              for _ in range(300)]
    for text in texts:
        assert vars(lines.Measures.of(text)) == expected_measures(text), repr(text)


def test_documents_are_cleaned_and_judged(spark):
    rng = random.Random(1)
    story = [" ".join(rng.choice(["rain", "hill", "sea", "boat", "wind", "road", "tree"]) + str(rng.randrange(99))
                      for _ in range(12)) + "." for _ in range(8)]
    menu = "Home | News | Sports | Weather | Archive | Shop | Jobs | Help"
    rows = [(1, "\n".join([menu, *story, "All rights reserved."])), (2, "\n".join([story[0], *[menu.replace(" |", f"{n} |") for n in range(20)]])),
            (3, "Too short."), (4, " ".join(story[:1] * 9)), (5, None), (6, ""), (None, "\n".join(story)), (1, "x")]
    found = lines.clean_lines(spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, kept string"))
    found = found.collect()
    assert len(found) == len(rows)
    by_id = {(row.doc_id, row.n_words > 1): row for row in found}
    assert by_id[1, True].kept and by_id[1, True].text == "\n".join(story)
    assert not by_id[2, True].kept and not by_id[2, True].base_failed and by_id[2, True].lost > 0.5
    assert all(by_id[key].base_failed and not by_id[key].kept for key in [(3, True), (4, True), (5, False), (6, False), (1, False)])
    assert by_id[None, True].kept and by_id[None, True].lost == 0
    assert lines.clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_text(spark):
    text = "\n".join(f"word{n} " * 9 + "ends here." for n in range(30_000))
    row = lines.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_words == 330_000 and row.n_dup_lines == 0 and row.base_failed
