"""Test that a delivery is joined against only a small subset of stored rows, however large both are."""

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.sources.incremental import MONTH_COLUMN, AppendTable
from tests.comparison import assert_same_rows


def test_read_matching_returns_only_matching_keys_with_out_of_order_rows(
    spark, store, configure
):
    configure(BROADCAST_LIMIT, 10_000)
    df = spark.range(2000).selectExpr(
        "id", f"IF(id < 1000, 201301, 201302) AS {MONTH_COLUMN}"
    )
    late_id, early_id = 7, 1500
    in_first_delivery = f"(id < 1000 AND id <> {late_id} OR id = {early_id})"
    table = AppendTable(spark, store.path("arrivals"), df.schema, [MONTH_COLUMN])
    table.write(1, df.where(in_first_delivery))
    second_delivery_df = df.where(f"NOT {in_first_delivery} OR id IN (8, {early_id})")
    assert_same_rows(
        table.read_matching([1], second_delivery_df, ["id"]),
        [(8, 201301), (early_id, 201302)],
    )
