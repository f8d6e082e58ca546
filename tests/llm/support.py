"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "copies",
    "each",
    "score",
    "kept",
    "size",
    "value",
    "node",
    "shard",
    "words",
    "fold",
    "a.b",
)


def make_prose(seed, n_words, vocabulary=3000):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "oli", "ke", "mu", "sä", "dor", "in", "é", "wa"]
    words = [
        "".join(syllables[int(digit)] for digit in str(int(vocabulary ** rng.random())))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 10 + [".", ","]) for word in words)


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank and very long texts, null IDs, duplicates, and an ID shared by two texts."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÄÖ  äö\u00a0x\x00 İK 語",
        make_prose(90, 30_000),
        "x" * 100_000,
    ]
    duplicate_row = (first_id + 10, make_prose(91, 60))
    shared_id = first_id + 11
    return [
        *enumerate(texts, first_id),
        *[duplicate_row] * 3,
        (shared_id, make_prose(92, 50)),
        (shared_id, make_prose(93, 50)),
        (None, duplicate_row[1]),
        (None, make_prose(94, 40)),
        (None, None),
    ]


def make_corpus(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, plus ``CONFLICTING_COLUMNS``."""
    ids, texts, sources = (
        [(*row, None)[col_index] for row in rows] for col_index in range(3)
    )
    table = pa.table(
        [ids, texts, sources],
        schema=pa.schema(dict(doc_id=pa.int64(), text=pa.utf8(), source=pa.utf8())),
    )
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def nulls_last(value):
    return (value is None, value)
