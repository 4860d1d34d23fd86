"""Verify that queries with a SQL equivalent match DuckDB results and avoid non-scalable physical operators."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from sundown import plans
from tests.support import assert_same_rows, run_sql

QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for topic in plans.TOPICS
    if find_spec(f"sundown.plans.{topic}_sql")
    for sql_module in [import_module(f"sundown.plans.{topic}_sql")]
    for name, query in plans.get_topic_queries(topic).items()
    if hasattr(sql_module, name.upper())
}
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    " percentile(",
    " median(",
)
# These queries fit state from the data or generate their own rows, so empty input needs a separate test.
NON_ROW_LEVEL_QUERIES = (
    "bucket_confusion_matrix",
    "category_profile",
    "engineered_feature_table",
    "feature_correlation_matrix",
    "feedback_report",
    "iqr_outlier_flags",
    "knn_imputation",
    "one_hot_encoding",
    "per_model_error_analysis_job",
    "results_folder_job",
    "saved_model_scoring",
    "speed_quintile_tiers",
    "stream_latest_orders",
    "target_encoding",
    "targeted_features",
    "voting_ensemble",
)


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir, (query, sql) = request.getfixturevalue(tables), QUERY_SQL_PAIRS[name]
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", NON_ROW_LEVEL_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, empty), run_sql(empty, sql))
