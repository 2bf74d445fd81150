import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm.license_scan import lcs_length, scan_licenses
from kerbside.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)

BSD_LICENSE_TEXT = next(
    template.text for template in TEMPLATES if template.label == "bsd"
)


def test_license_names_match_exact_words_at_any_position(spark):
    cases = {
        "The GNU\nGeneral--Public_License; CC-BY-SA": [
            ("gpl", 1, 4),
            ("cc-by", 5, 2),
            ("cc-by-sa", 5, 3),
        ],
        "cc by cc by cc": [("cc-by", 0, 2), ("cc-by", 2, 2)],
        "gnu general and public license, submit license, mit licenses, mit\u00a0license": [],
        make_random_text(random.Random(1), 300_000)
        + " Apache License": [("apache", 300_000, 2)],
        "the last word is mit": [],
        "license is the first": [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    docs = make_documents_df(
        spark, [*cases, (1, "cc by cc by cc"), (None, "cc by")], partitions=1
    )
    rows = collect_by_id(scan_licenses(docs.withColumn("spans", F.lit(1))))
    assert [
        [match[1:4] for match in rows[doc_id].matches] for doc_id in sorted(rows)
    ] == list(cases.values())
    assert [rows[doc_id].n_words for doc_id in (0, 1, 3, 6, 7)] == [8, 5, 300_002, 0, 0]


def test_matches_edited_notices_across_diagonals_but_not_scrambled_notices(
    spark, configure
):
    configure(BROADCAST_LIMIT, 0)
    words = BSD_LICENSE_TEXT.split()
    # Synthetic notice with words inserted so that no single alignment diagonal has enough votes.
    with_insertions = " sic ".join(
        " ".join(words[start : start + 7]) for start in range(0, 35, 7)
    )
    scrambled = " ".join(
        " ".join(words[start : start + 5]) for start in (5, 0, 15, 10, 25, 20, 35, 30)
    )
    texts = [
        f"one two {BSD_LICENSE_TEXT} three {BSD_LICENSE_TEXT}",
        f"one {with_insertions} two",
        scrambled,
        " ".join(words[:15]),
    ]
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [match[1:] for match in rows[0].matches] == [
        ("bsd", start, len(words), 1) for start in (2, len(words) + 3)
    ]
    assert [match[1:] for match in rows[1].matches] == [("bsd", 1, 39, 35 / len(words))]
    assert rows[2].matches == rows[3].matches == []


def test_handles_empty_corpus_and_rejects_short_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(
            make_documents_df(spark, []), [Template("x", "Unlicense", is_name=True)]
        )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row = row[:]
        for j, right_char in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_char == right_char
                else max(row[j], prev_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]
