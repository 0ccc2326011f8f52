"""Synthetic test texts and helpers for small DataFrames."""

import numpy as np
import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    " leading and trailing  ",
    "a  b   c \n d\te\r\nf",
    "no break  wide　 \u0085 next \x1c\x1f\x00 nul",
    "É é é ́x İstanbul ΟΔΟΣ ß K",
    "日本語 のテキスト 🙂🙂 👩‍👩‍👧 x🙂",
    "mark▁ inside ▁▁ a ▁",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "it's they'RE 'd.'s a.b,c!? 12.5% $3 #tag &c *x*",
    "﻿byte order mark",
    "x" * 5000,
    "ab " * 3000,
]


def random_words(seed, n_words, vocabulary=3000):
    """Generate random words, so that different seeds share no sequence long enough to affect a test."""
    return [
        f"w{word_id}"
        for word_id in np.random.default_rng(seed).integers(vocabulary, size=n_words)
    ]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(words)
    for position in np.random.default_rng(seed).choice(
        len(words), n_edits, replace=False
    ):
        edited[position] = f"e{seed}x{position}"
    return edited


def make_documents(spark, texts, partitions=3):
    """Build a documents DataFrame from an id-to-text mapping or ``(doc_id, text)`` pairs."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    ids = pa.array([row[0] for row in rows], pa.int64())
    contents = pa.array([row[1] for row in rows], pa.utf8())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": contents})
    ).repartition(partitions)


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by the first column of ``df``; a single value is not wrapped in a tuple."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
