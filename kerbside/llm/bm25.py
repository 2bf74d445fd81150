"""A BM25 inverted index that finds every indexed text scoring above a threshold for a batch of queries.

Retrieval is block-max WAND (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011) with
blocks that cover the same texts in all posting lists, and with the cursors of all queries advancing in lockstep.
"""

from functools import cached_property

import numpy as np

from kerbside.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
)

K1, B = 1.2, 0.75
TEXTS_PER_BLOCK = 4

_COMMON_TERM_FRACTION = 0.02
_PROBE_BATCH_SIZE = 1 << 18
# Score cutoffs are relaxed slightly so that floating-point rounding cannot drop a match.
_TOLERANCE_FACTOR = 1 - 1e-6


def _segmented_cumsum(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at the start of each run."""
    sums, (starts, sizes) = np.cumsum(values), runs(is_run_start)
    return sums - np.repeat(sums[starts] - values[starts], sizes)


class BlockMaxIndex:
    """An index of texts given as word hashes. A text's score cutoff for a match is ``threshold`` times its self-score.

    A text's most common terms, weighing up to a third of its cutoff, are pruned from the posting lists, and the cutoff
    is reduced by their weight. This keeps the lists short without losing recall; candidates are then scored in full.
    """

    def __init__(
        self, word_hashes: np.ndarray, text_lengths: np.ndarray, threshold: float
    ):
        self.size = len(text_lengths)
        self.threshold = threshold
        self.term_keys, word_terms = np.unique(word_hashes, return_inverse=True)
        pair_keys, tf = np.unique(
            sizes_to_parent_indices(text_lengths) * len(self.term_keys) + word_terms,
            return_counts=True,
        )
        texts, terms = np.divmod(pair_keys, max(len(self.term_keys), 1))
        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = text_lengths[texts] * self.size / max(len(word_hashes), 1)
        weights = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))

        self._text_bounds = sizes_to_offsets(np.bincount(texts, minlength=self.size))
        self._text_terms = terms
        self._text_weights = weights
        self.bars = threshold * np.bincount(texts, weights, self.size)

        common_first = np.lexsort((-doc_freqs, texts))
        terms = terms[common_first]
        weights = weights[common_first]
        doc_freqs = doc_freqs[common_first]
        in_prune_budget = (
            _segmented_cumsum(weights, run_start_mask(texts)) <= self.bars[texts] / 3
        )
        is_indexed = ~(
            in_prune_budget & (doc_freqs > _COMMON_TERM_FRACTION * self.size)
        )
        reduced_cutoffs = self.bars - np.bincount(
            texts, weights * ~is_indexed, self.size
        )
        self._list(
            terms[is_indexed],
            texts[is_indexed],
            (weights / reduced_cutoffs[texts])[is_indexed],
        )

    def _list(self, terms: np.ndarray, texts: np.ndarray, impacts: np.ndarray) -> None:
        """Build the posting lists and their blocks. An impact is a term's weight as a fraction of its text's cutoff."""
        order = np.lexsort((texts, terms))
        terms, texts = terms[order], texts[order]
        self._postings, self._posted_texts, self._impacts = (
            terms * self.size + texts,
            texts,
            impacts[order],
        )
        starts, sizes = runs(run_start_mask(terms, texts // TEXTS_PER_BLOCK))
        self._block_bounds, self._block_numbers = (
            sizes_to_offsets(sizes),
            texts[starts] // TEXTS_PER_BLOCK,
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, starts)
        self._term_bounds = sizes_to_offsets(
            np.bincount(terms[starts], minlength=len(self.term_keys))
        )

    @cached_property
    def terms(self) -> HashIndex:
        """The lookup from word hash to term id."""
        return HashIndex.of(self.term_keys)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, text and BM25 score of each match. Input (query, term) pairs must be distinct and sorted."""
        num_blocks = self.size // TEXTS_PER_BLOCK + 1
        hits = [np.zeros(0, np.int64)]
        for start, size in zip(
            *runs(run_start_mask(queries * num_blocks // _PROBE_BATCH_SIZE))
        ):
            hits += self._wand(
                *self._live_blocks(
                    queries[start : start + size], terms[start : start + size]
                )
            )
        hit_queries, texts = np.divmod(np.concatenate(hits), max(self.size, 1))
        scores = self.scores(queries, terms, hit_queries, texts)
        is_match = scores >= _TOLERANCE_FACTOR * self.bars[texts]
        return hit_queries[is_match], texts[is_match], scores[is_match]

    def scores(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        hit_queries: np.ndarray,
        texts: np.ndarray,
    ) -> np.ndarray:
        """Compute the full BM25 score of each (hit query, text) pair. ``queries`` and ``terms`` are as in ``search``."""
        sizes = np.diff(self._text_bounds)[texts]
        entries = concat_ranges(self._text_bounds[texts], sizes)
        query_keys = queries * len(self.term_keys) + terms
        lookup_keys = (
            np.repeat(hit_queries, sizes) * len(self.term_keys)
            + self._text_terms[entries]
        )
        in_query = (
            query_keys.take(np.searchsorted(query_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(
            sizes_to_parent_indices(sizes),
            self._text_weights[entries] * in_query,
            len(texts),
        )

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs where the block maxima, summed over the query's terms, reach the cutoff."""
        sizes = self._term_bounds[terms + 1] - self._term_bounds[terms]
        blocks = concat_ranges(self._term_bounds[terms], sizes)
        block_queries = np.repeat(queries, sizes)
        probe_keys = (block_queries - queries[0]) * (
            self.size // TEXTS_PER_BLOCK + 1
        ) + self._block_numbers[blocks]
        is_candidate = (
            np.bincount(probe_keys, self._block_maxima[blocks]) >= _TOLERANCE_FACTOR
        )[probe_keys]
        return block_queries[is_candidate], blocks[is_candidate]

    def _wand(self, queries: np.ndarray, blocks: np.ndarray) -> list[np.ndarray]:
        """Scan each candidate block with one cursor; return ``query * size + text`` for texts that reach the cutoff."""
        hits, cursors = [], self._block_bounds[blocks]
        while len(cursors):
            cursor_keys = queries * self.size + self._posted_texts[cursors]
            order = np.argsort(cursor_keys)
            queries = queries[order]
            blocks = blocks[order]
            cursors = cursors[order]
            cursor_keys = cursor_keys[order]
            is_run_start = run_start_mask(queries, self._block_numbers[blocks])
            starts, sizes = runs(is_run_start)

            # The pivot is the first text where the cumulative block maxima reach the cutoff; no earlier text can match.
            can_match = (
                _segmented_cumsum(self._block_maxima[blocks], is_run_start)
                >= _TOLERANCE_FACTOR
            )
            pivots = np.minimum.reduceat(
                np.where(can_match, cursor_keys, cursor_keys[-1]), starts
            )
            has_pivot = can_match[starts + sizes - 1]
            is_aligned = has_pivot & (cursor_keys[starts] == pivots)
            pivot_scores = np.add.reduceat(
                self._impacts[cursors] * (cursor_keys == np.repeat(pivots, sizes)),
                starts,
            )
            hits.append(pivots[is_aligned & (pivot_scores >= _TOLERANCE_FACTOR)])

            # Advance the cursors to the pivot, or past it once it has been scored.
            is_active = np.repeat(has_pivot, sizes)
            gaps = np.repeat(pivots + is_aligned, sizes) - cursor_keys
            lagging = np.flatnonzero(is_active & (gaps > 0))
            cursors[lagging] = np.searchsorted(
                self._postings, self._postings[cursors[lagging]] + gaps[lagging]
            )
            is_active &= cursors < self._block_bounds[blocks + 1]
            queries = queries[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
        return hits
