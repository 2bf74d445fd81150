"""Vectorised tokenisation and hashing of text batches, without allocating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.arrays import mix64, sizes_to_parent_indices, concat_ranges

SPACE = ord(" ")
_LONG_WORD_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lower-cases A-Z."""
    upper = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )


_WHITESPACE = " \t\n\v\f\r"
_ASCII = [chr(code) for code in range(128)]

VERBATIM = _build_translation_table(_WHITESPACE, lower=False)
LOWER_CASED = _build_translation_table(_WHITESPACE, lower=True)
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in _ASCII if not c.isalnum()), lower=True
)
ALPHABETIC = _build_translation_table(
    "".join(c for c in _ASCII if not c.isalpha()), lower=True
)


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def normalize_text(texts: pa.Array) -> pa.Array:
    """Apply Unicode lower-casing and replace non-ASCII runs other than letters and marks with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\x00-\x7F]+", " "
    )


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing all spans together eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = (
        mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
        if not len(pending):
            break
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the n-grams after appending one more element to each."""
    extended = ngram_hashes * _GOLDEN_RATIO_64
    extended ^= extended >> np.uint64(29)
    extended += next_hashes
    return extended


def rolling_ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` consecutive elements."""
    ngram_hashes = hashes
    for offset in range(1, n):
        ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], hashes[offset:])
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1] - 1``.
    ``data`` holds the byte-translated texts, each followed by a space; text ``t`` begins at byte ``text_starts[t]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | list[str | None], translation_table: bytes
    ) -> "Words":
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        raw, offsets = flatten_texts(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        data = raw.translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def gram_counts(self, n: int) -> np.ndarray:
        return np.maximum(self.counts - n + 1, 0)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the index of the first word of each n-gram. N-grams never cross text boundaries."""
        return concat_ranges(self.bounds[:-1], self.gram_counts(n))

    def grams(self, n: int) -> np.ndarray:
        """Return the hashes of the word n-grams within each text, in the order of ``gram_starts``."""
        return rolling_ngram_hashes(self.hashes, n)[self.gram_starts(n)]

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = pa.py_buffer(np.append(0, np.cumsum(self.ends - self.starts)))
        values = pa.py_buffer(self.data.translate(None, b" "))
        return pa.Array.from_buffers(
            pa.large_string(), len(self.starts), [None, offsets, values]
        )

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )
