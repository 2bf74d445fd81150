"""Detect license names and notices in documents using diagonal voting on shared word n-grams.

An n-gram at word ``i`` of a document and word ``j`` of a template votes for diagonal ``i - j``. An exact copy puts
all votes on one diagonal; insertions and deletions shift subsequent votes to a nearby diagonal.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.llm.arrays import list_array
from kerbside.llm.corpus import deduplicate_by_id
from kerbside.llm.license_templates import TEMPLATES, Template
from kerbside.llm.marks import join_annotations
from kerbside.llm.tasks import Columns, map_texts
from kerbside.llm.words import ALPHANUMERIC, Words
from kerbside.sources.tables import create_small_df

NAME_GRAM_WORDS = 2
NOTICE_GRAM_WORDS = 4

_MATCHES_TYPE = "array<struct<template: int, label: string, start: long, length: long, similarity: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.7,
    min_vote_share: float = 0.2,
    max_shift: int = 6,
) -> DataFrame:
    """Match documents against license templates and return ``doc_id, n_words, matches`` per document.

    Words are runs of digits, letters and non-ASCII characters; A-Z is case-folded. Each match has ``template`` (an
    index into ``templates``), ``label``, the span's ``start`` and ``length`` in words, and ``similarity``. Matches
    are sorted by start and template, and may overlap.

    A license name requires an exact phrase match. For a notice, diagonals up to ``max_shift`` apart are merged, and
    spans with votes from at least ``min_vote_share`` of its n-grams are compared with it word by word. The
    similarity (longest common subsequence length divided by the longer length) must reach ``min_similarity``.

    Null and empty texts have no words or matches. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the greatest text. Other columns are ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    ngrams = map_texts(docs, _rolling_hashes, "doc_id long, grams array<long>")
    # The templates already fit in driver memory, which bounds the size of the broadcast n-gram table.
    votes = ngrams.selectExpr("doc_id", "posexplode(grams) AS (word, gram)").join(
        F.broadcast(
            _build_template_ngrams(
                docs.sparkSession, templates, min_vote_share, max_shift
            )
        ),
        "gram",
    )
    group_keys = ["doc_id", "template", "shift", "needed"]
    diagonals = votes.groupBy(
        *group_keys, F.expr("word - template_word AS diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.min("word").alias("start"),
        F.max(F.expr("word + gram_words")).alias("end"),
    )
    diagonal_window = Window.partitionBy("doc_id").orderBy("template", "diagonal")
    is_within_shift = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) <= F.col("shift")
    spans = (
        diagonals.withColumn("opens_band", F.when(is_within_shift, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .where("votes >= needed")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "template", "end"))).alias(
                "spans"
            )
        )
    )
    docs_with_spans = join_annotations(docs, pin(spans, "license-spans"), "left")
    verify = partial(
        _verify_matches,
        [(template, _tokenize_template(template)) for template in templates],
        min_similarity,
    )
    return map_texts(
        docs_with_spans, verify, f"doc_id long, n_words long, matches {_MATCHES_TYPE}"
    )


def _tokenize_template(template: Template) -> list[bytes]:
    return Words.of([template.text], ALPHANUMERIC).data.split()


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    min_vote_share: float,
    max_shift: int,
) -> DataFrame:
    rows = []
    for template_idx, template in enumerate(templates):
        length = NAME_GRAM_WORDS if template.is_name else NOTICE_GRAM_WORDS
        ngrams = (
            Words.of([template.text], ALPHANUMERIC)
            .grams(length)
            .view(np.int64)
            .tolist()
        )
        if not ngrams:
            raise ValueError(
                f"The template {template.text!r} needs at least {length} words."
            )
        shift, vote_share = (
            (0, 1.0) if template.is_name else (max_shift, min_vote_share)
        )
        rows += [
            (ngram, length, template_idx, position, shift, vote_share * len(ngrams))
            for position, ngram in enumerate(ngrams)
        ]
    schema = "gram long, gram_words int, template int, template_word int, shift int, needed double"
    return create_small_df(spark, rows, schema)


def _rolling_hashes(batch: pa.RecordBatch) -> Columns:
    """Return two rows of n-gram hashes per document, one for each n-gram length."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    lengths = (NAME_GRAM_WORDS, NOTICE_GRAM_WORDS)
    ngrams = [
        list_array(words.grams(length).view(np.int64), words.gram_counts(length))
        for length in lengths
    ]
    return {
        "doc_id": pa.concat_arrays([batch["doc_id"]] * len(lengths)),
        "grams": pa.concat_arrays(ngrams),
    }


def _verify_matches(
    templates: list[tuple[Template, list[bytes]]],
    min_similarity: float,
    batch: pa.RecordBatch,
) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC)
    matches = []
    for doc_offset, spans in zip(words.bounds, batch["spans"].to_pylist()):
        matches.append([])
        for span in spans or ():
            template, template_words = templates[span["template"]]
            span_words = words.between(
                doc_offset + span["start"], doc_offset + span["end"]
            )
            similarity = lcs_length(template_words, span_words) / max(
                len(template_words), len(span_words)
            )
            if similarity >= (1 if template.is_name else min_similarity):
                matches[-1].append(
                    (
                        span["template"],
                        template.label,
                        span["start"],
                        len(span_words),
                        similarity,
                    )
                )
    return {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}


def lcs_length(first: Sequence[bytes], second: Sequence[bytes]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP that stores each row in one integer."""
    position_masks: dict[bytes, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = row & position_masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()
