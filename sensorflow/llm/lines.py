"""Clean documents line by line, then judge what is left of them.

Each line has to pass the rules for prose: it holds the end of a sentence and its
words are not strewn with symbols (punctuation), it is no row of links
(navigation), and it holds no notice that sites repeat on every page
(boilerplate).  Lines that fail are removed.  A document that loses too much
of its text this way is rejected, as are those that are too short or repeat
themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.textcodes import slices

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\f"

#: The end of a sentence, with closing quotes, brackets or a note number after it.
SENTENCE_END = re.compile(r"[.!?:;…。！？；：।؟۔](?:[\"'”’»)\]」』]|\[\d+\])*$")
#: The end of a sentence inside a line.
SENTENCE_BREAK = re.compile(r"[.!?…][\"'”’»)]?\s|[。！？]")
#: A word that ends in symbols, or in more than one exclamation or question mark.
STREWN = re.compile(r"(?:[#*$%&|<>@^~=_+\\]+|[!?]{2,})(?=\s|$)")
#: Marks between the links of a menu or a path of pages.
LINK_MARKS = re.compile(r"\s(?:[|»›>•·→]|::|/)\s")
#: Words of links and buttons, for lines of a few words.
LINK_WORDS = re.compile(
    r"^(?:home|menu|search|login|log in|sign in|sign up|register|next|previous|back to top|skip to content|read more"
    r"|more|share|tweet|print|contact|contact us|about|about us|faq|help|sitemap|subscribe|comments?)\b", re.I)
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:uses?|accept) cookies"
    r"|enable javascript|licensed under|subscribe to our|sign up for our|follow us on|click here|powered by"
    r"|copyright (?:©|\(c\)|\d{4})|©\s*\d{4}", re.I)

LINK_LINE_WORDS = 4
STREWN_SHARE = 0.2
LINK_SHARE = 0.15
LARGEST_LOSS = 0.5

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, lost double, text string")


def line_fault(line: str) -> str | None:
    """The first rule that a line breaks: ``punctuation``, ``navigation`` or
    ``boilerplate``; None for prose and for lines without words."""
    line = line.strip()
    if not line:
        return None
    words = line.count(" ") + 1
    if len(LINK_MARKS.findall(line)) > LINK_SHARE * words or words <= LINK_LINE_WORDS and LINK_WORDS.match(line):
        return "navigation"
    # a paragraph of several sentences may break off
    prose = SENTENCE_END.search(line) or SENTENCE_BREAK.search(line)
    if not prose or len(STREWN.findall(line)) > STREWN_SHARE * words:
        return "punctuation"
    # a long paragraph may mention such a notice, a short line is one
    if len(line) < 300 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside runs of ``size`` words that occur more than once."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    run = ids[:count]
    for step in range(1, size):
        _, run = np.unique(run * len(numbers) + ids[step : step + count], return_inverse=True)
    repeated = np.flatnonzero(np.bincount(run)[run] > 1)
    covered = np.zeros(len(words), bool)
    for step in range(size):
        covered[repeated + step] = True
    return int(covered.sum())


@dataclass(frozen=True)
class Measures:
    """What the plain limits on length and repetition look at.  Words are runs
    of characters other than ASCII white space."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @classmethod
    def of(cls, text: str) -> Measures:
        data = text.encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        blanks = len(data) - len(data.translate(None, WHITE_SPACE))
        return cls(len(words), len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)),
                   len(lines) - len(set(lines)), repeated_words(words))

    def fails(self) -> bool:
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def clean_lines(docs: DataFrame) -> DataFrame:
    """Per document its measures, whether it is ``kept``, the share of its
    characters ``lost`` with lines that failed, and the ``text`` left.

    ``base_failed`` tells that the document is too short (under 50 words) or
    repeats itself (over half of its words lie in repeated runs of three).
    Others are kept unless more than half of their characters are lost.  Null
    texts count as empty, which fail for their length.  Repeated rows and ids
    are judged one by one; an empty table gives no rows.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in Measures.__dataclass_fields__],
                            ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("lost", pa.float64()),
                            ("text", pa.string())])
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for start, stop in slices(texts):
                rows = []
                for doc_id, text in zip(ids[start:stop], texts[start:stop]):
                    measures = Measures.of(text)
                    left = "\n".join(line for line in text.split("\n") if not line_fault(line))
                    lost, failed = 1 - len(left) / max(len(text), 1), measures.fails()
                    rows.append({"doc_id": doc_id, **vars(measures), "base_failed": failed,
                                 "kept": not failed and lost <= LARGEST_LOSS, "lost": lost, "text": left})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(clean, RESULT)
