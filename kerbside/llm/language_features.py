"""Extract word and character n-gram features for language identification and count them within each task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from kerbside.llm.tasks import Batches, Columns, slice_text_batches
from kerbside.llm.words import (
    ALPHABETIC,
    Words,
    normalize_text,
    rolling_ngram_hashes,
    flatten_texts,
)

# Sentinel n-gram length that denotes a whole-word feature.
WORD_FEATURE = 0

_MAX_BUFFERED_ROWS = 500_000


def tokenize_alphabetic(texts: pa.Array) -> Words:
    return Words.of(normalize_text(texts), ALPHABETIC)


def _char_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash key of each n-gram. Except for unigrams, spaces mark the word boundaries."""
    space, separator = (pa.scalar(value, words.type) for value in (" ", ""))
    padded = (
        pc.binary_join_element_wise(space, words, space, separator)
        if length > 1
        else words
    )
    code_points = np.frombuffer(
        flatten_texts(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    sizes = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(sizes - length + 1, 0)
    ngrams = rolling_ngram_hashes(code_points.astype(np.uint64), length)[
        concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
    ]
    return sizes_to_parent_indices(counts), mix64(ngrams)


def extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash key of each feature of the given length."""
    if length == WORD_FEATURE:
        return np.arange(len(words)), Words.of(words, ALPHABETIC).hashes
    return _char_ngrams(words, length)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's integer code, the unique keys, and one input position for each unique key."""
    codes, unique_keys = pd.factorize(keys)
    positions = np.empty(len(unique_keys), np.int64)
    positions[codes] = np.arange(len(keys))
    return codes, unique_keys, positions


def _aggregate_counts(
    partial_counts: Iterator[tuple[np.ndarray, pa.RecordBatch]],
) -> Iterator[Columns]:
    """Partially aggregate ``count`` by key, buffering a bounded number of rows."""

    def merge_buffer() -> tuple[np.ndarray, pa.RecordBatch]:
        rows = pa.concat_batches([rows for _, rows in buffer])
        codes, keys, positions = factorize_keys(
            np.concatenate([keys for keys, _ in buffer])
        )
        sums = np.bincount(codes, rows["count"].to_numpy(), len(keys)).astype(np.int64)
        return keys, rows.drop_columns("count").take(positions).append_column(
            "count", pa.array(sums)
        )

    buffer = []
    for keyed_batch in partial_counts:
        buffer.append(keyed_batch)
        if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_ROWS:
            buffer = [merge_buffer()]
            if len(buffer[0][0]) > _MAX_BUFFERED_ROWS * 3 // 4:
                _, rows = buffer.pop()
                yield dict(zip(rows.schema.names, rows.columns))
    if buffer:
        _, rows = merge_buffer()
        yield dict(zip(rows.schema.names, rows.columns))


def _hash_languages(languages: pa.Array) -> np.ndarray:
    return pd.util.hash_array(languages.to_numpy(zero_copy_only=False))


def count_words(batches: Batches) -> Iterator[Columns]:
    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        words = tokenize_alphabetic(batch["text"])
        codes, keys, positions = factorize_keys(
            words.hashes + _hash_languages(batch["lang"])[words.owners]
        )
        columns = {
            "lang": batch["lang"].take(words.owners[positions]),
            "text": words.strings().take(positions),
        }
        return keys, pa.record_batch({**columns, "count": np.bincount(codes)})

    return _aggregate_counts(map(count_batch, slice_text_batches(batches)))


def count_features(longest_gram: int, batches: Batches) -> Iterator[Columns]:
    """Derive feature counts from word counts, so each word's n-grams are extracted once for the whole corpus."""

    def count_batch(
        batch: pa.RecordBatch, length: int
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        word_indices, features = extract_features(batch["text"], length)
        codes, keys, positions = factorize_keys(
            features + _hash_languages(batch["lang"])[word_indices]
        )
        columns = {
            "lang": batch["lang"].take(word_indices[positions]),
            "length": np.full(len(keys), length, np.int32),
            "key": features[positions].view(np.int64),
            "count": np.bincount(
                codes, batch["count"].to_numpy()[word_indices], len(keys)
            ).astype(np.int64),
        }
        return keys, pa.record_batch(columns)

    return _aggregate_counts(
        count_batch(batch, length)
        for batch in slice_text_batches(batches)
        for length in range(longest_gram + 1)
    )
