"""Tests that training epochs reuse precomputed inputs and match the reference formulas."""

import numpy as np

from sundown.execution import ship_package
from sundown.models import neural
from sundown.models.matrix import FEATURES, LABEL


def test_packed_blocks_contain_all_rows_with_arcsinh_applied(spark):
    ship_package(spark)
    columns = (
        f"array(FLOAT(id), -1F) AS {FEATURES}",
        f"FLOAT(id) AS {LABEL}",
        "id % 5 = 0 AS held",
    )
    blocks = neural._pack_batches(
        spark.range(100, numPartitions=3).selectExpr(*columns)
    ).toArrow()
    inputs, labels, is_validation = map(
        np.concatenate, zip(*neural._unpack_batches(blocks.to_batches()))
    )
    assert (
        len(blocks) == 3
        and list(labels) == list(range(100))
        and list(is_validation) == list(labels % 5 == 0)
    )
    assert np.array_equal(
        inputs, np.arcsinh(np.arcsinh(np.column_stack([labels, -np.ones_like(labels)])))
    )


def test_epoch_losses_cover_all_rows(spark):
    ship_package(spark)
    columns = (
        f"array(FLOAT(id)) AS {FEATURES}",
        f"FLOAT(id) AS {LABEL}",
        "id > 3 AS held",
    )
    blocks_df = neural._pack_batches(
        spark.range(6, numPartitions=3).selectExpr(*columns)
    ).coalesce(1)
    params = {"dropout": 0.0, "batch_rows": 2, "learning_rate": 0.1}
    zero_state = np.zeros((3, 7), dtype=np.float32)
    _, losses = neural._run_epoch(blocks_df, zero_state, [1, 2, 1], params, (42, 0))
    assert list(losses) == [(0 + 1 + 4 + 9) / 4, (16 + 25) / 2]


def test_adam_avoids_subnormal_moments_and_matches_reference_weights():
    sizes = [3, 8, 4, 1]
    params = {"dropout": 0.3, "batch_rows": 2, "learning_rate": 0.001}
    inputs = np.random.default_rng(0).standard_normal(
        (3001, 3), dtype=np.float32
    ) * np.float32([1, 1, 0])
    labels = inputs.sum(axis=1)
    initial_weights = neural._initialize_weights(sizes, 42)
    state = np.stack(
        [
            initial_weights,
            np.full_like(initial_weights, 0.001),
            np.full_like(initial_weights, 0.001),
        ]
    )
    weights, first_moment, second_moment = state.copy()
    neural._descend(state, sizes, inputs, labels, params, np.random.default_rng(1))

    rng = np.random.default_rng(1)
    keep_prob = np.float32(0.7)
    for batch in np.split(rng.permutation(3001), range(2, 3001, 2)):
        masks = [
            (rng.random((len(batch), units), dtype=np.float32) < keep_prob) / keep_prob
            for units in sizes[1:-1]
        ]
        gradient = neural.compute_gradient(
            weights, sizes, inputs[batch], labels[batch], masks
        )
        first_moment += (1 - 0.9) * (gradient - first_moment)
        second_moment += (1 - 0.999) * (gradient * gradient - second_moment)
        weights -= 0.001 * first_moment / (np.sqrt(second_moment) + 1e-8)

    def has_subnormals(values: np.ndarray) -> bool:
        return np.any(
            (values != 0) & (np.abs(values) < np.finfo(np.float32).smallest_normal)
        )

    assert np.array_equal(state[0], weights)
    assert has_subnormals(first_moment) and not has_subnormals(state)
