"""Compare every deterministic query with an independent reference implementation in DuckDB SQL."""

import pytest

from kerbside.cli import get_named_queries
from kerbside.cluster.skew import HEAVY_KEY_ROWS
from kerbside.queries import (
    activity_sql,
    geography_sql,
    modelling_sql,
    quality_sql,
    reports_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (activity_sql, geography_sql, modelling_sql, quality_sql, reports_sql)
    for name in get_named_queries()
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql(spark, configure, data_dir, name):
    # Lower the threshold so the shared licence is treated as a skewed key, as it is in a full year's data.
    configure(HEAVY_KEY_ROWS, 500)
    result_df = get_named_queries()[name](spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if node in plan
    ]
