import pytest

from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm.marks import join_annotations, split_by_bitmaps
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents with null, negative and duplicate ids of a narrower type (int) than the annotation ids (long)."""
    return spark.range(6000).selectExpr(
        "string(id) AS text", "int(nullif(id % 5000 - 10, 3)) AS doc_id"
    )


@pytest.fixture(scope="module")
def marks(spark):
    return pin(
        spark.range(-20, 6000, 5).selectExpr(
            "nullif(id DIV 10 * 10, 50) AS doc_id", "array(id) AS found"
        ),
        "m",
    )


@pytest.mark.parametrize(
    "limit", [1 << 20, 5000, 0], ids=["broadcast", "bitmap", "shuffle"]
)
def test_broadcast_limit_changes_join_strategy_but_not_results(
    docs, marks, configure, limit
):
    configure(BROADCAST_LIMIT, limit)
    for how, added_columns in {
        "inner": ["found"],
        "left": ["found"],
        "semi": [],
        "anti": [],
    }.items():
        joined_df = join_annotations(docs, marks, how)
        assert joined_df.columns == docs.columns + added_columns
        assert any("marked-ids" in file for file in joined_df.inputFiles()) == (
            limit == 5000
        )
        assert_same_rows(
            joined_df, docs.join(marks.frame, "doc_id", how).select(joined_df.columns)
        )


def test_bitmap_prefilter_has_few_false_positives(docs, marks):
    candidate_count, excluded_count = (
        df.count() for df in split_by_bitmaps(docs, marks.frame, bitmaps=1)
    )
    matched_count = docs.join(marks.frame, "doc_id", "semi").count()
    assert (
        candidate_count + excluded_count == 6000
        and matched_count <= candidate_count < matched_count + 0.05 * 6000
    )
