"""Word-based language identification that backs off to progressively shorter character n-grams for unseen words.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification", 2016.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import fits_broadcast
from kerbside.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    runs,
)
from kerbside.llm.corpus import (
    skew_safe_lookup,
    with_join_hint,
    alias_passthrough_columns,
)
from kerbside.llm.language_features import (
    WORD_FEATURE,
    count_features,
    count_words,
    factorize_keys,
    extract_features,
    tokenize_alphabetic,
)
from kerbside.llm.tasks import (
    Batches,
    Columns,
    with_computed_columns,
    map_batches,
    map_texts,
    slice_text_batches,
)

UNDETERMINED = "und"

_ENTRY_BYTES = 20
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``entries`` is a checkpointed table of ``key, lang, gain`` for each language's words and n-grams. A gain is the
    log ratio of a feature's frequency in that language to the frequency assumed for unseen features.
    ``languages`` is sorted by amount of training text, descending, which breaks ties.
    """

    languages: list[str]
    longest_gram: int
    entries: Checkpoint

    @classmethod
    def train(
        cls, docs: DataFrame, longest_gram: int = 5, min_share: float = 2e-6
    ) -> "LanguageModel":
        """Train on the word and n-gram counts of ``text`` per ``lang``, skipping rows where either is null.

        All words are kept. N-grams are only a fallback for unseen words, so those below ``min_share`` of a language's
        n-grams of the same length are pruned. This leaves at most ``longest_gram / min_share`` n-grams per language.
        """
        labelled_docs = docs.select(
            F.col("lang").cast("string").alias("lang"), F.col("text").alias("text")
        ).dropna()
        schema = "lang string, length int, key long, count long"
        features = map_batches(
            _build_vocabulary(labelled_docs),
            partial(count_features, longest_gram),
            schema,
        )
        features = pin(
            features.groupBy("lang", "length", "key").agg(
                F.sum("count").alias("count")
            ),
            "features",
        ).frame
        totals = pin(
            features.groupBy("lang", "length").agg(F.sum("count").alias("total")),
            "feature-totals",
        )
        frequency = F.col("count") / F.col("total")
        is_word = F.col("length") == WORD_FEATURE
        word_totals = (
            totals.frame.where(is_word).orderBy(F.desc("total"), "lang").collect()
        )
        # Unseen features are assigned half the minimum retainable frequency, so every gain is positive.
        min_frequency = F.when(
            is_word, min([min_share, *(1 / row.total for row in word_totals)])
        ).otherwise(min_share)
        selected_features = features.join(
            with_join_hint(totals), ["lang", "length"]
        ).where(is_word | (frequency >= min_share))
        entries = pin(
            selected_features.select(
                "key",
                "lang",
                F.log(2 * frequency / min_frequency).cast("float").alias("gain"),
            ),
            "model",
        )
        return cls([row.lang for row in word_totals], longest_gram, entries)

    def in_memory(self) -> "LanguageScorer":
        """Collect the model into an array-backed scorer, using up to 20 bytes per entry."""
        table = self.entries.frame.toArrow().sort_by("key")
        keys = table["key"].to_numpy().view(np.uint64)
        starts, sizes = runs(run_start_mask(keys))
        lang_indices = pc.index_in(
            table["lang"], pa.array(self.languages, table["lang"].type)
        ).to_numpy()
        gains = table["gain"].to_numpy()
        return LanguageScorer(
            self.languages,
            self.longest_gram,
            keys[starts],
            sizes_to_offsets(sizes),
            lang_indices,
            gains,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` between 0 and 1 to each row, based on its full ``text``.

    A model within the broadcast limit is broadcast, avoiding a shuffle. A larger model is joined to the documents'
    words instead, which gives the same results up to rounding.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is empty. Ties go to the
    language with more training text. Duplicate rows are each scored, and existing ``lang_pred`` and ``score``
    columns are overwritten. Empty input returns no rows.
    """
    docs, restore_columns = alias_passthrough_columns(docs, "text")
    if model.entries.rows and not fits_broadcast(
        docs, model.entries.rows * _ENTRY_BYTES
    ):
        return restore_columns(_identify_by_joins(docs, model))
    scorer = docs.sparkSession.sparkContext.broadcast(model.in_memory())
    return restore_columns(
        with_computed_columns(
            docs, lambda batch: scorer.value.predict(batch["text"]), _PREDICTION_SCHEMA
        )
    )


@dataclass
class LanguageScorer:
    """In-memory model in CSR layout: feature ``keys[i]`` has entries ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex.of(self.keys)

    def _mean_gains(
        self, word_indices: np.ndarray, keys: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its in-vocabulary features, and a mask of words that have none."""
        key_indices = self._index.find(keys)
        word_indices = word_indices[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        sizes = self.bounds[key_indices + 1] - self.bounds[key_indices]
        entry_indices = concat_ranges(self.bounds[key_indices], sizes)
        num_languages = len(self.languages)
        flat_indices = (
            np.repeat(word_indices, sizes) * num_languages
            + self.entry_languages[entry_indices]
        )
        gain_sums = np.bincount(
            flat_indices, self.entry_gains[entry_indices], num_words * num_languages
        ).reshape(num_words, num_languages)
        feature_counts = np.bincount(word_indices, minlength=num_words)
        return gain_sums / np.maximum(feature_counts, 1)[:, None], feature_counts == 0

    def _word_gains(self, keys: np.ndarray, words: pa.Array) -> np.ndarray:
        gains, is_unseen = self._mean_gains(np.arange(len(keys)), keys, len(keys))
        unseen = np.flatnonzero(is_unseen)
        for length in range(self.longest_gram, 0, -1):
            if not len(unseen):
                break
            gains[unseen], is_unseen = self._mean_gains(
                *extract_features(words.take(unseen), length), len(unseen)
            )
            unseen = unseen[is_unseen]
        return gains

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = tokenize_alphabetic(texts)
        codes, keys, positions = factorize_keys(words.hashes)
        gains = self._word_gains(keys, words.strings().take(positions))
        gain_sums = np.column_stack(
            [np.bincount(words.owners, column[codes], len(texts)) for column in gains.T]
        )
        return _predict_from_sums(self.languages, texts, gain_sums, words.counts)


def _predict_from_sums(
    languages: list[str],
    texts: pa.Array,
    gain_sums: np.ndarray,
    word_counts: np.ndarray,
) -> Columns:
    """Predict each text's language and confidence from its per-language sums of word gains."""
    # Words within a text are highly correlated, so the logits grow only with the square root of the word count.
    logits = gain_sums / np.sqrt(np.maximum(word_counts, 1))[:, None]
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    lang_indices = np.where(has_letter, gain_sums.argmax(axis=1), len(languages))
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(lang_indices),
        "score": confidence * has_letter,
    }


def _build_vocabulary(labelled_docs: DataFrame) -> DataFrame:
    """Return ``lang, text, count`` for each distinct word in each language."""
    words = map_batches(
        labelled_docs, count_words, "lang string, text string, count long"
    )
    return words.groupBy("lang", "text").agg(F.sum("count").alias("count"))


def _identify_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts using their digest as the join key. Word gains are averaged, so duplicates do not affect them."""
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    words = map_texts(
        docs.select("digest", "text"),
        _count_text_words,
        "digest binary, word long, count long",
    )
    scored_words = skew_safe_lookup(
        words, _compute_word_gains(docs, model), "word", how="left"
    )
    mean_exprs = (
        f"sum(count * coalesce(gains[{lang_idx}], 0)) / sum(count)"
        for lang_idx in range(len(model.languages))
    )
    text_gains = pin(
        scored_words.groupBy("digest").agg(
            F.array(*map(F.expr, mean_exprs)).alias("means")
        ),
        "text-gains",
    )
    docs_with_means = skew_safe_lookup(docs, text_gains, "digest", how="left").select(
        *docs.drop("digest").columns, "means"
    )
    return with_computed_columns(
        docs_with_means,
        partial(_predict_from_means, model.languages),
        _PREDICTION_SCHEMA,
    ).drop("means")


def _compute_word_gains(docs: DataFrame, model: LanguageModel) -> Checkpoint:
    """Compute ``word, gains`` once per distinct word, using the first backoff step with an in-vocabulary feature."""
    vocabulary = _build_vocabulary(
        docs.select(F.lit(UNDETERMINED).alias("lang"), "text")
    ).select("text")
    features = map_batches(
        vocabulary,
        partial(_extract_backoff_features, model.longest_gram),
        "word long, step int, key long",
    )
    entries_by_key = model.entries.frame.groupBy("key").agg(
        F.collect_list(F.struct("lang", "gain")).alias("entries")
    )
    matched_features = skew_safe_lookup(
        features, pin(entries_by_key, "known-features"), "key"
    ).withColumn("gains", F.map_from_entries("entries"))
    mean_exprs = (
        F.avg(F.coalesce(F.try_element_at("gains", F.lit(lang)), F.lit(0.0)))
        for lang in model.languages
    )
    step_gains = matched_features.groupBy("word", "step").agg(
        F.array(*mean_exprs).alias("gains")
    )
    return pin(
        step_gains.groupBy("word").agg(F.min_by("gains", "step").alias("gains")),
        "word-gains",
    )


def _extract_backoff_features(longest_gram: int, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        word_hashes = extract_features(batch["text"], WORD_FEATURE)[1].view(np.int64)
        for step, length in enumerate([WORD_FEATURE, *range(longest_gram, 0, -1)]):
            word_indices, keys = extract_features(batch["text"], length)
            yield {
                "word": word_hashes[word_indices],
                "step": np.full(len(keys), step, np.int32),
                "key": keys.view(np.int64),
            }


def _count_text_words(batch: pa.RecordBatch) -> Columns:
    words = tokenize_alphabetic(batch["text"])
    codes, _, positions = factorize_keys(words.hashes + words.owners.view(np.uint64))
    digests = batch["digest"].take(words.owners[positions])
    return {
        "digest": digests,
        "word": words.hashes[positions].view(np.int64),
        "count": np.bincount(codes),
    }


def _predict_from_means(languages: list[str], batch: pa.RecordBatch) -> Columns:
    word_counts = tokenize_alphabetic(batch["text"]).counts
    mean_gains = np.zeros((batch.num_rows, len(languages)))
    mean_gains[word_counts > 0] = (
        batch["means"].flatten().to_numpy().reshape(-1, len(languages))
    )
    return _predict_from_sums(
        languages, batch["text"], mean_gains * word_counts[:, None], word_counts
    )
