"""Tests for result parity on large-data and skew code paths, and for pruning and pushdown in query plans."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from sundown.domain import CIRCUIT_ID, COMPLETION_DATE, ORDER_NUMBER, START_DATE
from sundown.execution import materialize
from sundown.models import imported
from sundown.operators import ranking
from sundown.operators.categories import Census
from sundown.operators.encoding import CodeEncoder, OneHotEncoder, TargetEncoder
from sundown.operators.joins import join_lookup, semi_join
from sundown.plans import extracts, features, inputs
from sundown.sources import uploads
from tests.support import assert_same_rows


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_large_lookup_uses_salted_shuffle_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN STRING(id % 5000) END AS key"
    df = session.range(30_000).selectExpr("id", key_expr)
    lookup_df = df.where("key != '7'").groupBy("key").count()
    salted_df = join_lookup(df, lookup_df, ["key"], broadcast_bytes=1000)
    broadcast_df = join_lookup(df, lookup_df, ["key"])
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(salted_df)
    assert_same_rows(
        salted_df, df.join(lookup_df, "key", "left").select(*salted_df.columns)
    )
    assert_same_rows(broadcast_df, salted_df)
    assert (
        salted_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 6000
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_semi_join_returns_each_matching_row_once(spark, broadcast_bytes):
    keys_df = spark.createDataFrame([(1,), (1,), (4,), (None,), (99,)], "id bigint")
    assert sorted(
        row.id for row in semi_join(spark.range(9), keys_df, broadcast_bytes).collect()
    ) == [1, 4]


def test_reloaded_target_encoder_gives_same_values_via_join(spark, odd, tmp_path):
    df = inputs.feedback(spark, odd)
    columns = ["program", "sales_tier", "cir_bill_type"]
    encoder = TargetEncoder.fit(inputs.labelled(df), columns, "disco_duration")
    encoder.save(spark, str(tmp_path))
    loaded_encoder = TargetEncoder.load(spark, str(tmp_path))
    join_encoder = replace(
        loaded_encoder, encodings=replace(loaded_encoder.encodings, inline_rows=3)
    )
    assert (
        encoder.columns == columns[:2]
        and join_encoder.encodings.listed("program") is None
    )
    categories_df = df.select("row_id", *columns)
    assert_same_rows(
        join_encoder.transform(categories_df), encoder.transform(categories_df)
    )


def test_range_partitioned_vocabulary_indexing_matches_single_task(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "STRING(id % 1700) AS code", "nullif(STRING(id % 3), '0') AS flag"
    )

    def build_vocabularies():
        codes_df = CodeEncoder.from_census(Census.of(df, df.columns)).codes.table
        return codes_df, OneHotEncoder.fit(df, df.columns).vocabulary

    single_task_vocabularies = build_vocabularies()
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 200)
    for partitioned_df, expected_df in zip(
        build_vocabularies(), single_task_vocabularies
    ):
        assert (
            "_range" in get_query_plan(partitioned_df)
            and partitioned_df.dtypes == expected_df.dtypes
        )
        assert_same_rows(partitioned_df, expected_df)


@pytest.mark.parametrize("categories", [5, 2000])
def test_one_hot_matrix_schema_is_independent_of_cardinality(
    spark, tmp_path, categories
):
    df = spark.range(categories + 1).selectExpr(
        "id", "format_string('%05d', id) AS code", "STRING(id % 2) AS flag"
    )
    OneHotEncoder.fit(df.where(f"id < {categories}"), ["code", "flag"]).save(
        spark, str(tmp_path)
    )
    encoder = OneHotEncoder.load(spark, str(tmp_path))
    matrix_df = encoder.matrix(df, ["id"])
    names = {row.slot: row.name for row in encoder.vocabulary.collect()}
    assert matrix_df.dtypes == [
        ("id", "bigint"),
        ("size", "int"),
        ("indices", "array<int>"),
        ("values", "array<tinyint>"),
    ]
    assert sorted(names) == list(range(categories))
    for row_id, size, indices, values in matrix_df.collect():
        expected_names = [f"CODE_{row_id:05d}"] * (0 < row_id < categories) + [
            "FLAG_1"
        ] * (row_id % 2)
        assert (size, [names[slot] for slot in indices], values) == (
            categories,
            expected_names,
            [1] * len(expected_names),
        )


def test_only_high_cardinality_weights_use_shuffle_join(spark, tiny):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    weights_df = session.range(1000).selectExpr(
        "'m' AS model", "'CIR_TECH_TYPE_' || id AS feature", "id / 10 AS weight"
    )
    weights_df = weights_df.union(session.sql("SELECT 'm', 'DOM_INTL_FLAG_D', 2D"))
    categories = {"cir_tech_type": F.lit("70"), "dom_intl_flag": F.lit("D")}
    circuits_df = inputs.circuits(session, tiny).withColumns(categories)
    scored_df = imported.with_predictions(
        materialize(circuits_df), weights_df, broadcast_bytes=5000
    )
    joins = re.findall(r"^\(\d+\) (\w+Join)", get_query_plan(scored_df), re.MULTILINE)
    assert sorted(joins) == ["BroadcastHashJoin"] * 4 + ["SortMergeJoin"]
    assert scored_df.select("predicted_duration").distinct().collect() == [(9,)]


def test_imported_models_support_large_weight_tables(spark, tiny):
    weights_df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 'even', 'odd') AS model",
        "INT(id) AS slot",
        "'CIR_TECH_TYPE_' || id AS feature",
        "id / 1e3 AS weight",
    )
    weights_df = weights_df.union(spark.sql("SELECT 'odd', -1, 'INTERCEPT', 10D"))
    df = (
        inputs.circuits(spark, tiny)
        .limit(1)
        .withColumn("cir_tech_type", F.lit("150000"))
    )
    assert sorted(imported.score_circuits(df, [], weights_df).collect()) == [
        ("even", "ok", 150, 80),
        ("odd", "ok", 10, 80),
    ]
    vectors_by_model = dict(imported.align_features(df, [], weights_df).collect())
    assert [
        (len(vector), sum(vector), vector.index(1))
        for _, vector in sorted(vectors_by_model.items())
    ] == [
        (100_000, 1, 75_000),
        (100_001, 1, 0),
    ]


def test_hot_keys_are_detected_from_lookup_without_scanning_input(spark):
    fail_on_scan_df = spark.range(9).selectExpr("id % 3 + 1 DIV (id - id) AS key")
    join_lookup(
        fail_on_scan_df,
        spark.sql("SELECT 1L AS key, 5 AS n"),
        ["key"],
        broadcast_bytes=0,
        rows_per_key="n",
    )


def test_large_upload_is_parsed_across_partitions(spark):
    content = "CIR_ID,DISCO_DURATION,PREDICTION\n" + "a,1,2\n" * 20_000
    lines_df = uploads.parse_lines(
        spark.createDataFrame(
            [(1, "big.csv", content)], ["file_id", "file_name", "content"]
        )
    )
    rows_per_partition = [
        row[1]
        for row in lines_df.groupBy(F.spark_partition_id())
        .agg(F.count_if("fits"))
        .collect()
    ]
    assert sum(rows_per_partition) == 20_000 and max(rows_per_partition) <= 8000


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, tiny):
    plan = get_query_plan(features.vendor_counts(spark, tiny))
    assert "ReadSchema: struct<cir_id:string,prod_yr_mth:int,vendor:string>" in plan
    assert (
        "row_number(), 1, Partial" in plan
        and len(re.findall(r"\) Exchange", plan)) == 1
    )


def test_extract_pushes_down_month_filter_and_deduplicates_both_join_sides(spark, tiny):
    plan = get_query_plan(extracts.open_orders_extract(spark, tiny))
    assert (
        "GreaterThanOrEqual(prod_yr_mth,202501)" in plan
        and plan.count("row_number(), 1, Partial") == 2
    )


def test_circuit_with_many_orders_triggers_aqe_skew_join(spark, tiny):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    warehouse = inputs.extracts(session, tiny)
    circuit_id = warehouse.closed().first().cir_id
    baseline_count = warehouse.closed().count()
    dates = {
        "report_date": date(2024, 2, 1),
        START_DATE: date(2024, 1, 1),
        COMPLETION_DATE: date(2024, 1, 9),
    }
    orders_df = session.range(60_000).select(
        F.md5(F.col("id").cast("string")).alias(ORDER_NUMBER)
    )
    orders_df = orders_df.withColumns(
        {
            name: F.lit(value)
            for name, value in (dates | {CIRCUIT_ID: circuit_id}).items()
        }
    )
    closed_df = replace(
        warehouse,
        snapshots=warehouse.snapshots.unionByName(orders_df, allowMissingColumns=True),
    ).closed()
    assert (
        closed_df.toArrow().num_rows == baseline_count + 60_000
        and "SortMergeJoin(skew=true)" in get_query_plan(closed_df)
    )


def test_sampled_keys_filter_circuits_before_shuffle(spark, tiny):
    warehouse = inputs.extracts(spark, tiny)
    plan_tree = get_query_plan(
        warehouse.only(warehouse.labelled()).labelled()
    ).partition("\n\n")[0]
    join_to_scan = plan_tree[plan_tree.index("BroadcastHashJoin LeftSemi") :].partition(
        "Scan parquet"
    )[0]
    assert "Exchange" not in join_to_scan and "Window" not in join_to_scan
