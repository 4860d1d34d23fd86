"""A feed-forward network trained in parallel with parameter averaging (Zinkevich et al., 2010; McMahan et al., 2017).

Each epoch is one Spark job. Every task starts from the same weights, runs mini-batch Adam on its partition and
returns its weights, which are averaged in proportion to training row counts. Tasks are stateless between epochs,
so a failed task can simply be retried. The same pass computes the loss of the epoch's starting weights.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.execution import materialize, ship_package
from sundown.models.matrix import FEATURES, LABEL, Matrix
from sundown.models.stopping import Losses, best_step, run_with_early_stopping
from sundown.operators.sampling import stratified_sample_flag
from sundown.operators.scaling import Scaler
from sundown.sources.files import read_json, write_json

# Maximum number of parallel training tasks. Limits the size of the weights collected to the driver per epoch.
MAX_REPLICAS = 256
ADAM_BETAS = (0.9, 0.999)
# Adam moments below the threshold no longer affect the weights. Larger ones cannot become subnormal between flushes.
FLUSH_TO_ZERO_THRESHOLD = 1e-32
FLUSH_INTERVAL_STEPS = 32

BLOCK_DTYPES = {FEATURES: np.float32, LABEL: np.float32, "held": np.bool_}
EPOCH_RESULT_SCHEMA = "state binary, rows array<bigint>, squared_errors array<double>"

Layers = list[tuple[np.ndarray, np.ndarray]]


def is_validation_row(df: DataFrame, keys: Sequence[str], seed: int) -> Column:
    """Flag the 20% of rows that are held out from training for early stopping."""
    return stratified_sample_flag(df, keys, seed=seed, purpose="validation")


def _layer_views(weights: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Return each layer's weight matrix and bias as views into the flat ``weights`` array."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(sizes):
        block = weights[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def _initialize_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)),
        dtype=np.float32,
    )
    rng = np.random.default_rng(seed)
    for matrix, _ in _layer_views(weights, sizes):
        matrix[:] = rng.uniform(-1, 1, matrix.shape) / np.sqrt(len(matrix))
    return weights


def _compress_tails(features: np.ndarray) -> np.ndarray:
    """Compress the long tails of scaled features, without clipping, so outliers don't dominate the gradients."""
    return np.arcsinh(np.arcsinh(features))


def _compute_activations(
    layers: Layers, inputs: np.ndarray, masks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    activations = [inputs]
    for depth, (matrix, bias) in enumerate(layers[:-1]):
        hidden = np.dot(activations[-1], matrix)
        hidden += bias
        np.maximum(hidden, 0, out=hidden)
        if masks:
            hidden *= masks[depth]
        activations.append(hidden)
    return [*activations, activations[-1] @ layers[-1][0] + layers[-1][1]]


def forward(
    weights: np.ndarray,
    sizes: Sequence[int],
    inputs: np.ndarray,
    masks: Sequence[np.ndarray] = (),
) -> list[np.ndarray]:
    """Return the inputs and each layer's activations. Dropout ``masks`` scale the hidden units (0 if dropped)."""
    return _compute_activations(_layer_views(weights, sizes), inputs, masks)


def _backpropagate(
    layers: Layers,
    layer_grads: Layers,
    inputs: np.ndarray,
    labels: np.ndarray,
    masks: Sequence[np.ndarray],
) -> None:
    """Overwrite ``layer_grads`` with the gradient of each layer."""
    activations = _compute_activations(layers, inputs, masks)
    delta = 2 * (activations[-1] - labels[:, None]) / len(labels)
    for depth in reversed(range(len(layers))):
        np.dot(activations[depth].T, delta, out=layer_grads[depth][0])
        np.add.reduce(delta, out=layer_grads[depth][1])
        if depth:
            delta = np.dot(delta, layers[depth][0].T)
            delta *= activations[depth] > 0
            delta *= masks[depth - 1]


def compute_gradient(
    weights: np.ndarray,
    sizes: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    masks: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the gradient of the mean squared error with respect to the weights."""
    grad = np.empty_like(weights)
    _backpropagate(
        _layer_views(weights, sizes), _layer_views(grad, sizes), inputs, labels, masks
    )
    return grad


def _adam_step(
    state: np.ndarray, grad: np.ndarray, scratch: np.ndarray, learning_rate: float
) -> None:
    """Apply one Adam update to ``state`` in place. Overwrites ``grad`` and ``scratch`` with intermediate results."""
    weights, first_moment, second_moment = state
    np.square(grad, out=scratch)
    for moment, update, beta in zip(
        (first_moment, second_moment), (grad, scratch), ADAM_BETAS
    ):
        update -= moment
        update *= 1 - beta
        moment += update
    np.sqrt(second_moment, out=scratch)
    scratch += 1e-8
    np.multiply(first_moment, learning_rate, out=grad)
    grad /= scratch
    weights -= grad


def _flush_subnormals(moments: np.ndarray) -> None:
    """Zero tiny moments. Those of inactive weights would get stuck as subnormal floats, which are very slow on CPUs."""
    moments[np.abs(moments) < FLUSH_TO_ZERO_THRESHOLD] = 0


def _descend(
    state: np.ndarray,
    sizes: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    params: Mapping,
    rng,
) -> None:
    """Run Adam over shuffled mini-batches. ``state`` holds the weights and Adam's two moment estimates.

    Batches are small relative to the weights, so the layer views and scratch buffers are reused across steps.
    """
    grad, scratch = np.empty_like(state[:2])
    layers = _layer_views(state[0], sizes)
    layer_grads = _layer_views(grad, sizes)
    num_hidden_units = sum(sizes[1:-1])
    layer_spans = list(pairwise(accumulate(sizes[1:-1], initial=0)))
    keep_prob = np.float32(1 - params["dropout"])
    order = rng.permutation(len(labels))
    for step, start in enumerate(range(0, len(order), params["batch_rows"])):
        if step % FLUSH_INTERVAL_STEPS == 0:
            _flush_subnormals(state[1:])
        batch_size = len(row_idx := order[start : start + params["batch_rows"]])
        flat_mask = (
            rng.random(batch_size * num_hidden_units, dtype=np.float32) < keep_prob
        ) * (1 / keep_prob)
        masks = [
            flat_mask[batch_size * lo : batch_size * hi].reshape(batch_size, -1)
            for lo, hi in layer_spans
        ]
        _backpropagate(
            layers, layer_grads, inputs.take(row_idx, axis=0), labels[row_idx], masks
        )
        _adam_step(state, grad, scratch, params["learning_rate"])


def _pack_batches(df: DataFrame) -> DataFrame:
    """Compress feature tails, serialise each Arrow batch into one row and materialise the result for all epochs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in (LABEL, "held")
            }
            arrays[FEATURES] = _compress_tails(batch[FEATURES].flatten().to_numpy())
            yield pa.record_batch(
                {name: [arrays[name].tobytes()] for name in BLOCK_DTYPES}
            )

    return materialize(
        df.mapInArrow(pack, ", ".join(f"{name} binary" for name in BLOCK_DTYPES))
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            inputs, labels, is_val = (
                np.frombuffer(batch[n][row].as_py(), dtype)
                for n, dtype in BLOCK_DTYPES.items()
            )
            yield inputs.reshape(len(labels), -1), labels, is_val


def _run_epoch(
    packed_df: DataFrame,
    state: np.ndarray,
    sizes: Sequence[int],
    params: Mapping,
    seed: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Train for one epoch. Return the updated state, and the training and validation MSE before the update."""
    broadcast_state = packed_df.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_weights = broadcast_state.value[0]
        local_state = broadcast_state.value.copy()
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        counts = np.zeros(2, dtype=np.int64)
        sse = np.zeros(2)
        for inputs, labels, is_val in _unpack_batches(batches):
            counts += np.bincount(is_val, minlength=2)
            sse += np.bincount(
                is_val,
                (forward(start_weights, sizes, inputs)[-1][:, 0] - labels) ** 2,
                minlength=2,
            )
            _descend(local_state, sizes, inputs[~is_val], labels[~is_val], params, rng)
        yield pa.record_batch(
            {
                "state": [local_state.tobytes()],
                "rows": [counts],
                "squared_errors": [sse],
            }
        )

    results = packed_df.mapInArrow(train_partition, EPOCH_RESULT_SCHEMA).collect()
    broadcast_state.destroy()
    states = [
        np.frombuffer(result.state, dtype=np.float32).reshape(state.shape)
        for result in results
    ]
    counts = np.array([result.rows for result in results])
    mse = np.sum([result.squared_errors for result in results], axis=0) / np.maximum(
        counts.sum(axis=0), 1
    )
    return np.average(states, axis=0, weights=counts[:, 0]).astype(np.float32), mse


@dataclass(frozen=True)
class NeuralModel:
    """A network with the weights of the epoch with the lowest validation loss. Its raw output is standardised days."""

    features: list[str]
    params: dict
    weights: list[float]
    centre: float
    spread: float
    history: list[Losses]

    @classmethod
    def fit(
        cls, matrix: Matrix, params: Mapping, seed: int, is_val: Column | None = None
    ) -> "NeuralModel":
        """Train the network, holding out the rows flagged by ``is_val`` for validation (a random 20% by default).

        Uses ``params["replicas"]`` tasks, or more if the matrix has more partitions, up to ``MAX_REPLICAS``.
        """
        ship_package(matrix.rows.sparkSession)
        if is_val is None:
            is_val = is_validation_row(matrix.rows, matrix.keys, seed)
        scaler = Scaler.standard(matrix.rows.where(~is_val), [LABEL])
        label_mean = scaler.centres[LABEL]
        label_std = scaler.spreads[LABEL]
        num_replicas = min(
            max(params["replicas"], matrix.rows.rdd.getNumPartitions()), MAX_REPLICAS
        )
        df = matrix.in_parts(num_replicas).rows.select(
            F.col(FEATURES).cast("array<float>"),
            F.expr(f"FLOAT({scaler.sql(LABEL)}) AS {LABEL}"),
            is_val.alias("held"),
        )
        packed_df = _pack_batches(df)
        sizes = cls._sizes(matrix.names, params)
        weights_by_epoch = []

        def run_epochs() -> Iterator[Losses]:
            weights = _initialize_weights(sizes, seed)
            state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
            for epoch in count():
                weights_by_epoch.append(state[0])
                state, mse = _run_epoch(packed_df, state, sizes, params, (seed, epoch))
                if epoch:
                    yield Losses(*(mse * label_std**2).tolist())

        history = run_with_early_stopping(run_epochs())
        best_weights = weights_by_epoch[best_step(history)].tolist()
        return cls(
            list(matrix.names),
            dict(params),
            best_weights,
            label_mean,
            label_std,
            history,
        )

    @staticmethod
    def _sizes(features: Sequence[str], params: Mapping) -> list[int]:
        return [len(features), *params["hidden_units"], 1]

    def predict(self, df: DataFrame, inputs: Column, output: str) -> DataFrame:
        ship_package(df.sparkSession)
        weights = np.array(self.weights)
        sizes = self._sizes(self.features, self.params)

        @F.pandas_udf("double")
        def predict_standardised_days(features: pd.Series) -> pd.Series:
            return pd.Series(
                forward(
                    weights, sizes, _compress_tails(np.stack(features).astype(float))
                )[-1][:, 0]
            )

        return df.withColumn(
            output, self.centre + self.spread * predict_standardised_days(inputs)
        )

    def importances(self) -> dict[str, float]:
        return {}

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(
            spark,
            f"{folder}/losses.json",
            [losses._asdict() for losses in self.history],
        )
        write_json(
            spark,
            f"{folder}/model.json",
            {k: value for k, value in vars(self).items() if k != "history"},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NeuralModel":
        history = [
            Losses(**losses) for losses in read_json(spark, f"{folder}/losses.json")
        ]
        return cls(**read_json(spark, f"{folder}/model.json"), history=history)
