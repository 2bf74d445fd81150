"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abuse often targets groups, so a naive classifier learns that mentioning one is toxic. To counter this, each labelled
sentence with an identity term is paired with a counterfactual in which the term is swapped, and their squared logit
difference is added to the loss (Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.llm.arrays import (
    HashIndex,
    list_array,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from kerbside.llm.corpus import deduplicate_by_id, alias_passthrough_columns
from kerbside.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from kerbside.llm.marks import join_annotations
from kerbside.llm.tasks import (
    Batches,
    Columns,
    with_computed_columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from kerbside.llm.words import (
    ALPHANUMERIC,
    Words,
    extend_ngram_hashes,
    normalize_text,
    hash_spans,
)

# Identity terms by category. Terms within a category can be swapped to generate counterfactuals.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "latino",
        "indian",
        "chinese",
        "mexican",
    ),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_BYTES = (5, 7)
# Minimum log-likelihood ratio against the base rate; weaker features are treated as noise.
_MIN_EVIDENCE = 5
_SENTENCE_END = r"[.!?\n]+"
_COUNT_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class _Identities:
    """Identity term hashes, with the start offset and size of each term's category."""

    hashes: np.ndarray
    line_starts: np.ndarray
    line_sizes: np.ndarray

    @classmethod
    def of(cls, categories: Sequence[Sequence[str]]) -> "_Identities":
        terms = _tokenize(
            pa.array(
                [term for category in categories for term in category], pa.string()
            )
        )
        if (terms.counts != 1).any() or len(set(terms.hashes)) < len(terms.hashes):
            raise ValueError("Identity terms must be distinct single words.")
        sizes = np.array([len(category) for category in categories], np.int64)
        return cls(
            terms.hashes,
            np.repeat(sizes_to_offsets(sizes)[:-1], sizes),
            np.repeat(sizes, sizes),
        )

    @cached_property
    def index(self) -> HashIndex:
        return HashIndex.of(self.hashes)

    def swap(self, hashes: np.ndarray, random_values: np.ndarray) -> np.ndarray:
        """Replace each identity term with another from the same category, selected by ``random_values``."""
        term_idx = self.index.find(hashes)
        positions = np.flatnonzero(term_idx >= 0)
        term_idx = term_idx[positions]
        swapped = hashes.copy()
        starts = self.line_starts[term_idx]
        sizes = self.line_sizes[term_idx]
        shifts = 1 + random_values[positions] % np.maximum(sizes - 1, 1)
        swapped[positions] = self.hashes[starts + (term_idx - starts + shifts) % sizes]
        return swapped


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(normalize_text(texts), ALPHANUMERIC)


def _keys(
    words: Words, hashes: np.ndarray, identities: _Identities
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and feature keys for unigrams, bigrams with an identity term, and prefixes of long words."""
    is_term = identities.index.find(hashes) >= 0
    bigram_idx = np.flatnonzero(
        (is_term[:-1] | is_term[1:]) & (words.owners[:-1] == words.owners[1:])
    )
    row_idx = [words.owners, words.owners[bigram_idx]]
    keys = [
        hashes,
        mix64(extend_ngram_hashes(hashes[bigram_idx], hashes[bigram_idx + 1])),
    ]
    for size in _STEM_BYTES:
        long_word_idx = np.flatnonzero((words.ends - words.starts >= size) & ~is_term)
        row_idx.append(words.owners[long_word_idx])
        keys.append(
            ~hash_spans(
                words.data,
                words.starts[long_word_idx],
                np.full(len(long_word_idx), size),
            )
        )
    return np.concatenate(row_idx), np.concatenate(keys)


def _encode_features(
    row_idx: np.ndarray, key_idx: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and feature indices: ``2 * n`` if key ``n`` is present, and also ``2 * n + 1`` if it is repeated."""
    codes = np.sort(row_idx * num_keys + key_idx)
    codes = 2 * codes + ~run_start_mask(codes)
    return np.divmod(codes[run_start_mask(codes)], max(2 * num_keys, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on binary features for the presence and repetition of each of the ``keys`` in a text."""

    identities: _Identities
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        pairing_penalty: float = 1.0,
        sparsity_penalty: float = 0.25,
        max_examples: int = 100_000,
        max_keys: int = 2048,
    ) -> "ToxicityModel":
        """Train on the ``docs`` (``doc_id, text``) that have a 0 or 1 label in ``labels`` (``doc_id, toxic``).

        Up to ``max_examples`` labelled documents, and as many sentence pairs, are sampled by hash. The corpus text
        is scanned once to materialise the sample. Spark counts its words and stems and selects the ``max_keys``
        most strongly associated with toxicity; only the resulting feature lists are collected to the driver.
        ``pairing_penalty`` weights the pairs' mean squared logit difference against the mean document loss.

        Null labels and ids are ignored, and conflicting labels resolve to toxic. Documents are deduplicated by id,
        keeping the maximum text. With no toxic examples, the model scores every text near 0.
        """
        valid_labels_df = labels.select(
            "doc_id", F.col("toxic").cast("boolean").alias("toxic")
        ).dropna()
        valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max("toxic").alias("toxic")
        )
        sampled_labels = pin(
            _sample_by_hash(valid_labels_df, ["doc_id"], max_examples), "labels"
        )
        labelled_df = join_annotations(
            docs.select("doc_id", F.col("text").alias("text")), sampled_labels
        )
        examples_df = deduplicate_by_id(
            pin(labelled_df, "examples", codec="zstd").frame
        )

        identities = _Identities.of(identity_terms)
        keys = np.union1d(
            _select_predictive_keys(examples_df, identities, max_keys),
            identities.hashes,
        )
        num_features = 2 * len(keys)
        untrained = cls(identities, keys, np.zeros(num_features), 0.0)
        features_df = map_texts(
            examples_df,
            untrained._describe,
            "doc_id long, toxic boolean, features array<int>",
        )
        rows = (
            features_df.groupBy("toxic", "features")
            .count()
            .orderBy("toxic", "features")
            .toArrow()
        )
        pairs = map_texts(
            examples_df.select("text"),
            untrained._pair,
            "original array<int>, swapped array<int>",
        )
        pairs = _sample_by_hash(pairs.distinct(), pairs.columns, max_examples).toArrow()

        weights, bias = fit_paired_logistic(
            SparseRows.of(rows["features"], num_features),
            rows["toxic"].to_numpy(),
            rows["count"].to_numpy(),
            SparseRows.of(pairs["original"], num_features).minus(
                SparseRows.of(pairs["swapped"], num_features)
            ),
            pairing_penalty,
            sparsity_penalty,
        )
        return replace(untrained, weights=weights, bias=bias)

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex.of(self.keys)

    def _feature_lists(self, words: Words, hashes: np.ndarray) -> pa.ListArray:
        row_idx, keys = _keys(words, hashes, self.identities)
        key_idx = self._index.find(keys)
        row_idx, features = _encode_features(
            row_idx[key_idx >= 0], key_idx[key_idx >= 0], len(self.keys)
        )
        return list_array(
            features.astype(np.int32), np.bincount(row_idx, minlength=len(words.counts))
        )

    def _describe(self, batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        features = self._feature_lists(words, words.hashes)
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "features": features,
        }

    def _pair(self, batch: pa.RecordBatch) -> Columns:
        """Return the original and counterfactual features of each sentence containing an identity term."""
        texts = self._naming_a_group(batch["text"])
        words = _tokenize(
            self._naming_a_group(pc.split_pattern_regex(texts, _SENTENCE_END).flatten())
        )
        sentence_hashes = mix64(np.add.reduceat(words.hashes, words.bounds[:-1]))
        swapped = self.identities.swap(
            words.hashes, (sentence_hashes >> np.uint64(1)).view(np.int64)[words.owners]
        )
        return {
            "original": self._feature_lists(words, words.hashes),
            "swapped": self._feature_lists(words, swapped),
        }

    def _naming_a_group(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return texts.take(
            np.unique(words.owners[self.identities.index.find(words.hashes) >= 0])
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize(texts)
        features = SparseRows.of(
            self._feature_lists(words, words.hashes), len(self.weights)
        )
        return sigmoid(features.times(self.weights) + self.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed over each row's full ``text``.

    Null or empty text scores the same as text with no matching features. Duplicate rows are each scored, and an
    existing ``toxicity`` column is overwritten. No shuffle is needed.
    """
    docs, restore = alias_passthrough_columns(docs, "text")
    return restore(
        with_computed_columns(
            docs,
            lambda batch: {"toxicity": model.predict(batch["text"])},
            "toxicity double",
        )
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    docs, restore = alias_passthrough_columns(docs, "text")
    return restore(
        score_toxicity(docs, model)
        .where(F.col("toxicity") < threshold)
        .drop("toxicity")
    )


def _sample_by_hash(source: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Return a deterministic sample. Rows are prefiltered so per-partition top-k results don't overload one task."""
    source = pin(source, "sampled")
    sample_hash = F.pmod(F.xxhash64(*columns), F.lit(1 << 40))
    candidates_df = source.frame.where(
        sample_hash < (2 * max_rows + 100) / max(source.rows, 1) * (1 << 40)
    )
    return candidates_df.orderBy(sample_hash, *columns).limit(max_rows)


def _select_predictive_keys(
    examples_df: DataFrame, identities: _Identities, max_keys: int
) -> np.ndarray:
    """Select the keys whose presence or repetition is most associated with toxicity, by log-likelihood ratio."""
    base_rate = examples_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not base_rate:
        return np.zeros(0, np.uint64)
    schema = "key long, repeated boolean, toxic long, documents long"
    counts = map_batches(
        examples_df, partial(_count_features, identities), schema
    ).groupBy("key", "repeated")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    num_toxic = F.col("toxic")
    num_clean = F.col("documents") - F.col("toxic")
    num_docs = F.col("documents")
    llr = num_toxic * F.log(num_toxic / num_docs / base_rate)
    llr += F.when(
        num_clean > 0, num_clean * F.log(num_clean / num_docs / (1 - base_rate))
    ).otherwise(0)
    significant_df = counts.where(
        (num_toxic > 1) & (num_toxic > base_rate * num_docs) & (llr >= _MIN_EVIDENCE)
    )
    top_keys_df = (
        significant_df.groupBy("key")
        .agg(F.max(llr).alias("evidence"))
        .orderBy(F.desc("evidence"), "key")
        .limit(max_keys)
    )
    return top_keys_df.toArrow()["key"].to_numpy().view(np.uint64)


def _count_features(identities: _Identities, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, _COUNT_SLICE_BYTES):
        words = _tokenize(batch["text"])
        row_idx, keys = _keys(words, words.hashes, identities)
        key_idx, unique_keys = pd.factorize(keys)
        row_idx, features = _encode_features(row_idx, key_idx, len(unique_keys))
        doc_counts = np.bincount(features)
        toxic_counts = np.bincount(
            features, batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
        ).astype(np.int64)
        observed = np.flatnonzero(doc_counts)
        keys = unique_keys[observed // 2].view(np.int64)
        yield {
            "key": keys,
            "repeated": observed % 2 == 1,
            "toxic": toxic_counts[observed],
            "documents": doc_counts[observed],
        }
