import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import tokens
from kerbside.llm.cutting_stock import plan_patterns, solve_relaxation
from kerbside.llm.packing import assemble_sequences, pack_sequences
from kerbside.llm.token_files import TokenShard, read_token_files, write_token_files
from kerbside.llm.tokens import Encoder, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    make_documents_df,
    make_random_text,
)

FRAGMENTS = [
    *"aZ9 \n\t\r.,'!)\"<|",
    "  ",
    "'s",
    "'ll",
    "é",
    "e\u0301",
    "\u0301",
    "Σ",
    "İ",
    "東",
    "😀",
]
FRAGMENTS += [
    "<|endoftext|>",
    "\u00a0",
    "\u0085",
    "\u1680",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x00",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_ways(request):
    path = get_tokenizer_path(request.param)
    return Encoder(path, 2, by_word=True), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path("byte_bpe_50k.json"), 2, by_word=True)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    word_encoder, tokenizer = both_ways
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    token_ids, token_counts = word_encoder.encode(pa.array(texts, pa.string()))
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_encoding_is_correct_after_word_cache_overflow(monkeypatch, ids_of, by_word):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    rng = random.Random(1)
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"), 2, by_word)
    for text in (
        make_random_text(rng, word_count, 200) for word_count in (20, 20, 20, 300, 5)
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_token_files_round_trip_in_id_order(spark, tmp_path, encoder, ids_of):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "# has the end id #",
        make_random_text(rng, 20_000),
        *(make_random_text(rng, rng.randrange(90)) for _ in range(200)),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts)) | {
        900: "b"
    }
    docs_df = make_documents_df(
        spark, [*texts_by_id.items(), (900, "a"), (900, "b"), (None, "no id")]
    ).withColumn("start", F.lit(1))
    output_dir = str(tmp_path / "with space")
    manifest = (
        write_token_files(docs_df, encoder, output_dir, sequence_length=16, shards=3)
        .orderBy("start")
        .collect()
    )

    expected = [ids_of(texts_by_id[doc_id]) for doc_id in sorted(texts_by_id)]
    start_offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        (*row[:3], unpack_token_ids(row.ids))
        for row in read_token_files(spark, output_dir).collect()
    )
    assert actual == list(
        zip(sorted(texts_by_id), start_offsets, map(len, expected), expected)
    )

    sequences = [
        sequence
        for row in manifest
        for sequence in TokenShard(f"{output_dir}/{row.file}")
    ]
    assert len(manifest) == 3 and {
        len(sequence["input_ids"]) for sequence in sequences
    } == {16}
    unpadded_ids = [
        sequence["input_ids"].filter(sequence["attention_mask"])
        for sequence in sequences
    ]
    assert pa.concat_arrays(unpadded_ids).to_pylist() == sum(expected, [])
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, output_dir)


def test_shard_reads_are_zero_copy(spark, tmp_path, encoder, ids_of):
    text = make_random_text(random.Random(3), 5000)
    (row,) = write_token_files(
        make_documents_df(spark, [text]), encoder, str(tmp_path), sequence_length=8
    ).collect()
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(f"{tmp_path}/{row.file}")
    assert (
        shard[1100]["input_ids"].to_numpy(zero_copy_only=True).tolist()
        == ids_of(text)[8800:8808]
    )
    assert (
        len(shard) == -(-row.n_tokens // 8)
        and pa.total_allocated_bytes() <= allocated_before
    )


def test_no_documents(spark, tmp_path, encoder):
    assert (
        write_token_files(
            make_documents_df(spark, []), encoder, str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_sequences(make_documents_df(spark, []), encoder).collect() == []


def assert_valid_packing(
    pieces: list, expected: dict[int, list[int]], capacity: int
) -> float:
    """Assert that each token is in exactly one piece and sequences have no gaps; return the padding fraction."""
    reconstructed, sequence_lengths = {}, Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = reconstructed.setdefault(piece.doc_id, [])
        assert (piece.start, piece.doc_tokens) == (
            len(token_ids),
            len(expected[piece.doc_id]),
        )
        token_ids += unpack_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) // 4 > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        reconstructed == expected
        and sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sequence_lengths.total() / capacity / len(sequence_lengths)


def test_packing_splits_only_long_documents_and_is_independent_of_partitioning(
    spark, configure, encoder, ids_of
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 3000),
        *(make_random_text(rng, rng.randrange(40)) for _ in range(600)),
        *["copy"] * 300,
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    packed_df = pack_sequences(
        make_documents_df(spark, rows).withColumn("length", F.lit(1)), encoder, 64
    )
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()
    assert assert_valid_packing(pieces, dict(enumerate(map(ids_of, texts))), 64) < 0.01
    assert all(piece.start % 64 == 0 for piece in pieces)
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert b"".join(sequence.ids for sequence in sorted(sequences)) == b"".join(
        piece.ids for piece in sorted_pieces
    )

    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        pack_sequences(make_documents_df(spark, rows[::-1], partitions=5), encoder, 64),
        pieces,
    )


@pytest.mark.parametrize(("max_padding", "sequences"), [(1.0, 100), (0.01, 63)])
def test_packing_splits_documents_to_limit_padding(
    spark, encoder, ids_of, max_padding, sequences
):
    text = " a" * 39
    pieces = pack_sequences(
        make_documents_df(spark, [text] * 100), encoder, 64, max_padding
    ).collect()
    assert_valid_packing(pieces, dict.fromkeys(range(100), ids_of(text)), 64)
    assert len({piece.sequence_id for piece in pieces}) == sequences


def test_column_generation_reaches_textbook_optimum():
    # The example in chapter 13 of Chvátal, "Linear Programming", 1983.
    patterns, pattern_counts = solve_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100, rounds=50
    )
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx([211, 395, 610, 97])


def test_column_generation_outperforms_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert [
        sum(p.repeats for p in plan_patterns(histogram, 100, rounds))
        for rounds in (0, 50)
    ] == [1100, 900]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 48), st.integers(1, 5) | st.integers(1, 10**11)))
def test_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern in plan_patterns(histogram, 48):
        assert pattern.tokens <= 48
        packed_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == histogram
