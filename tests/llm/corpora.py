"""Builders for small test corpora. All texts are synthetic."""

import random

import numpy as np

from kerbside.sources.tables import create_small_df

# Null, empty, whitespace-only and unusual texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "nul\x00inside \x1f word",
    "naïve\u00a0café 東京 😀",
    "y" * 5000,
]


def make_documents_df(spark, texts, partitions: int = 3):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their list index as the id."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def make_random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.getrandbits(48)}"
    return " ".join(words)


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
