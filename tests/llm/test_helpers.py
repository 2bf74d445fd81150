import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm.arrays import HashIndex, mix64
from kerbside.llm.corpus import deduplicate_by_id, alias_passthrough_columns
from kerbside.llm.places import pack_positions, unpack_positions
from kerbside.llm.tasks import map_groups, map_texts
from kerbside.llm.words import ALPHANUMERIC, VERBATIM, Words
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB9 \t\n\x0b\x00\x1f_-é\u00a0東"), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("alphabet", "pattern", "prepare"),
    [
        (VERBATIM, r"[^\x20\x09-\x0D]+", str),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", str.lower),
    ],
    ids=["verbatim", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_tokenization_matches_regex(alphabet, pattern, prepare, texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], alphabet)
    expected = [re.findall(pattern, prepare(text or "")) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])


def test_word_hashes_match_only_for_equal_words():
    distinct_words = [
        stem + suffix
        for length in range(1, 80)
        for stem in ("a" * length,)
        for suffix in ("", "b", "\x00")
    ]
    hashes = Words.of(
        [" ".join(distinct_words), "\n".join(reversed(distinct_words))], VERBATIM
    ).hashes
    assert len(set(hashes)) == len(distinct_words)
    assert (hashes == hashes[::-1]).all()


def test_hash_index_finds_keys_added_incrementally():
    keys = mix64(np.arange(3000, dtype=np.uint64))
    index = HashIndex(2000)
    index.add(keys[:700])
    index.add(keys[700:2000])
    assert index.find(keys).tolist() == [*range(2000), *[-1] * 1000]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**31)
        ),
        min_size=1,
    )
)
def test_pack_positions_round_trip(positions):
    groups, doc_ids, word_offsets = np.array(positions + positions[::-1], np.int64).T
    columns, order = pack_positions(groups, doc_ids, word_offsets)
    assert np.array_equal(
        unpack_positions(pa.record_batch(columns)),
        [doc_ids[order], word_offsets[order]],
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    keys_df = spark.range(100).selectExpr("id % 6 AS key")
    group_sizes_df = map_groups(
        keys_df,
        ["key"],
        lambda rows: [{"key": rows["key"][:1], "n": [len(rows)]}],
        "key long, n long",
    )
    assert_same_rows(group_sizes_df, keys_df.groupBy("key").count())


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_map_texts_replaces_invalid_utf8(spark, configure, large_types):
    configure("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert_same_rows(
        map_texts(invalid_df, lambda batch: {"text": batch["text"]}, "text string"),
        [("a\ufffdb",)],
    )


def test_deduplicate_by_id_preserves_passthrough_columns(spark):
    rows = [
        (1, "a", 1, 0),
        (1, "b", 2, 0),
        (1, None, 3, 0),
        (2, None, 4, 0),
        (2, None, 4, 0),
        (None, "c", 5, 0),
    ]
    df = create_small_df(spark, rows, "doc_id int, text string, `a.b` int, row int")
    df, restore_columns = alias_passthrough_columns(df, "doc_id", "text")
    deduplicated_df = restore_columns(deduplicate_by_id(df))
    assert deduplicated_df.columns == ["doc_id", "text", "a.b", "row"]
    assert_same_rows(deduplicated_df, [(1, "b", 2, 0), (2, None, 4, 0)])
