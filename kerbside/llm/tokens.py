"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbside.llm.arrays import HashIndex, sizes_to_offsets, concat_ranges
from kerbside.llm.words import hash_spans, flatten_texts

CACHED_WORDS = 2_000_000
CACHED_IDS = 16_000_000
_WORDS_PER_CALL = 256


def _build_flag_table(*byte_classes: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that sets bit ``n`` for members of the ``n``-th byte class."""
    byte_classes = [set(members) for members in byte_classes]
    return bytes(
        sum(1 << bit for bit, members in enumerate(byte_classes) if byte in members)
        for byte in range(256)
    )


_VISIBLE = range(0x21, 0x7F)
# UTF-8 leading bytes that never start a whitespace character.
_SOLID = {*_VISIBLE, *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
# Split before a space followed by a byte in _SOLID, before a line feed preceded by a visible ASCII character,
# and before punctuation preceded by a letter. Each rule uses one bit across the three tables.
_CUT_BEFORE = _build_flag_table(b" ", b"\n", b'.,;:!?$%&*#)"')
_IF_PRECEDED_BY = _build_flag_table((), _VISIBLE, string.ascii_letters.encode())
_IF_FOLLOWED_BY = _build_flag_table(_SOLID)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where texts can be split without changing their tokens, including each text's start."""
    current_flags, prev_flags, next_flags = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_CUT_BEFORE, _IF_PRECEDED_BY, _IF_FOLLOWED_BY)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = current_flags[1:-1] & (prev_flags[:-2] | next_flags[2:])
    # Don't split before a text's last byte: its lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary[:-1])


class _WordCache:
    """Cache of token ids, keyed by 64-bit word hash."""

    def __init__(self, words: int):
        self.index = HashIndex(words)
        self.bounds = np.zeros(words + 1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def has_room(self, words: int) -> bool:
        return (
            self.index.size + words < len(self.bounds)
            and self.bounds[self.index.size] < CACHED_IDS
        )

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        next_slot = self.index.size
        offset = self.bounds[next_slot]
        if offset + len(ids) > len(self.ids):
            self.ids = np.concatenate(
                [self.ids[:offset], np.zeros(offset // 2 + len(ids), np.uint32)]
            )
        self.ids[offset : offset + len(ids)] = ids
        self.bounds[next_slot : next_slot + len(sizes) + 1] = offset + sizes_to_offsets(
            sizes
        )
        self.index.add(hashes)


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each. Nulls are treated as empty strings.

    With ``by_word``, each worker caches token ids per word, which is several times faster. The output is identical
    as long as no token crosses the start of a word or a letter-to-punctuation boundary. This holds for typical
    byte-level and end-of-word vocabularies, but not for SentencePiece.

    Send the encoder to executors as a broadcast variable, so its cache lasts for the job and is freed afterwards.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._cache: _WordCache | None = None
        self.end_id = end_id
        self.by_word = by_word
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids, sizes = (
            self._encode_by_word(texts)
            if self.by_word
            else self._tokenize(texts.fill_null("").to_pylist())
        )
        return (
            np.insert(ids.astype(self.dtype), np.cumsum(sizes), self.end_id),
            sizes + 1,
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_texts(texts)
        starts = find_word_starts(data, text_offsets)
        lengths = np.diff(starts, append=len(data))
        hashes = hash_spans(data, starts, lengths)
        if not (self._cache and self._cache.has_room(len(starts))):
            self._cache = _WordCache(max(CACHED_WORDS, len(starts)))
        cache = self._cache

        slots = cache.index.find(hashes)
        miss_idx = np.flatnonzero(slots < 0)
        new_hashes, unique_idx, inverse_idx = np.unique(
            hashes[miss_idx], return_index=True, return_inverse=True
        )
        slots[miss_idx] = cache.index.size + inverse_idx
        spans = zip(
            starts[miss_idx[unique_idx]].tolist(),
            lengths[miss_idx[unique_idx]].tolist(),
        )
        cache.add(
            new_hashes,
            *self._tokenize(
                [data[start : start + length].decode() for start, length in spans]
            ),
        )

        id_offsets = cache.bounds[slots]
        sizes = cache.bounds[slots + 1] - id_offsets
        return cache.ids[concat_ranges(id_offsets, sizes)], np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(starts, text_offsets)]
        )
