"""Near-duplicate detection: an LSH forest clusters candidates, which are then verified on full shingle sets."""

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.llm.arrays import binary_array
from kerbside.llm.confirmation import CandidateVerifier
from kerbside.llm.corpus import (
    skew_safe_lookup,
    deduplicate_by_id,
    alias_passthrough_columns,
    with_canonical_id,
)
from kerbside.llm.lsh_forest import LSHForest
from kerbside.llm.marks import join_annotations
from kerbside.llm.shingles import (
    minhash_signatures,
    compute_set_digests,
    build_shingle_sets,
)
from kerbside.llm.tasks import Columns, map_texts
from kerbside.operators.graphs import connected_components


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_documents: int = 200,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per document, labelling each connected component by its minimum id.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each document is represented by its distinct shingles, or
    by a single shingle of all its words if it is too short. Two documents share an edge if the Jaccard similarity of
    their full shingle sets is at least ``threshold``. Shingles are compared by 64-bit hash; the LSH forest misses
    about one in a million pairs near the threshold.

    Identical sets are deduplicated first with a partial aggregate, so exact duplicates never generate pairs. The LSH
    candidate pairs then connect the distinct sets into clusters, and all edges within a cluster are computed exactly,
    in blocks of about ``block_documents`` documents.

    A null or empty text has an empty set and matches nothing. Rows with a null ``doc_id`` are dropped, and duplicate
    ids resolve to the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    forest = LSHForest(threshold)
    sketch = partial(_compute_signatures, shingle_words, forest.signature_length)
    sketches = pin(
        map_texts(
            docs,
            sketch,
            "doc_id long, n_shingles long, digest binary, signature binary",
        ),
        "sketches",
    )
    canonicalised = with_canonical_id(
        sketches.frame.withColumn("digest", F.expr("IF(n_shingles > 0, digest, NULL)"))
    )
    distinct_sets = canonicalised.where("doc_id = original AND n_shingles > 0").select(
        "doc_id", "n_shingles", "signature"
    )

    candidate_clusters = connected_components(forest.candidates(distinct_sets)).toDF(
        "doc_id", "neighbourhood"
    )
    verifier = CandidateVerifier(
        Fraction(threshold).limit_denominator(), shingle_words, block_documents
    )
    components = verifier.components(
        docs, distinct_sets.join(candidate_clusters, "doc_id")
    )
    labelled = skew_safe_lookup(
        canonicalised,
        pin(components.toDF("original", "root"), "components"),
        "original",
        how="left",
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("root", "original").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for the lowest ``doc_id`` in each group from ``find_near_duplicate_groups``."""
    duplicate_ids = pin(
        groups.where("doc_id <> component_id").select("doc_id"), "later-copies"
    )
    docs, restore_columns = alias_passthrough_columns(docs, "doc_id", "text")
    return restore_columns(
        join_annotations(deduplicate_by_id(docs), duplicate_ids, "anti")
    )


def _compute_signatures(
    shingle_words: int, length: int, batch: pa.RecordBatch
) -> Columns:
    shingles, sizes = build_shingle_sets(batch["text"], shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": binary_array(
            compute_set_digests(shingles, sizes).ravel(), 2 * (sizes > 0)
        ),
        "signature": binary_array(
            minhash_signatures(shingles, sizes, length).ravel(), length * (sizes > 0)
        ),
    }
