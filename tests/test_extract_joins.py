"""Tests that wide circuit rows are shuffled only if they may match an order, and are joined without a sort."""

import pytest

from sundown.domain import CIRCUIT_KEY
from sundown.operators import joins
from sundown.operators.extracts import Extracts
from sundown.plans import extracts


@pytest.fixture
def circuits_sent(monkeypatch) -> list[int]:
    """Record the number of input circuit rows for each join with the orders."""
    row_counts = []
    original_modelled = Extracts._modelled

    def modelled_spy(self, months):
        circuits_df = original_modelled(self, months)
        row_counts.append(circuits_df.count())
        return circuits_df

    monkeypatch.setattr(Extracts, "_modelled", modelled_spy)
    return row_counts


def test_training_extract_shuffles_only_circuits_with_orders(
    spark, tiny, tmp_path, circuits_sent
):
    output_df = extracts.training_extract(spark, tiny, str(tmp_path))
    assert circuits_sent == [output_df.select(*CIRCUIT_KEY).distinct().count()]


def test_training_set_shuffles_only_circuits_with_orders_exactly_once(
    spark, tiny, tmp_path, circuits_sent
):
    extracts.training_set_append(spark, tiny, str(tmp_path))
    output_df = extracts.training_set_append(spark, tiny, str(tmp_path)).where(
        "origin = 'warehouse'"
    )
    assert circuits_sent == [output_df.select(*CIRCUIT_KEY).distinct().count()]


@pytest.mark.parametrize("key_type", ["int", "bigint"])
@pytest.mark.parametrize("most_hashed", [0, 1000])
def test_join_is_exact_despite_bitmap_collisions(
    spark, monkeypatch, capsys, key_type, most_hashed
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    monkeypatch.setattr(joins, "MOST_HASHED_ROWS", most_hashed)
    wide_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    narrow_df = spark.range(80).selectExpr(
        f"CAST(nullif(id % 40 * 9, 0) AS {key_type}) AS key", "id AS other"
    )
    build_side = joins.NarrowSide.of(narrow_df, ["key"])
    joined_df = build_side.joined_to(build_side.candidates(wide_df))
    joined_df.explain()
    assert ("ShuffledHashJoin" in capsys.readouterr().out) == bool(most_hashed)
    assert sorted(joined_df.collect()) == sorted(
        wide_df.join(narrow_df, "key").collect()
    )
