"""Arrow utilities for Python tasks: size-bounded batches, sorted group processing and batch tokenization."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.execution import ship_package
from sundown.llm.columns import TEXT, sanitize_text

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 2048
RESULTS_PER_BATCH = 256

Batches = Iterator[pa.RecordBatch]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of at most ``MAX_SLICE_BYTES`` and ``MAX_SLICE_ROWS``. An oversized text gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str = TEXT,
    *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF, one slice at a time. Null texts are passed as empty strings."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: _coalesce_batches(func(batches)), schema)


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices of at most ``MAX_SLICE_ROWS``, using ``iter_text_slices`` if there is a text column."""
    for batch in batches:
        if TEXT in batch.column_names:
            yield from (batch[row_slice] for row_slice in iter_text_slices(batch[TEXT]))
        else:
            yield from (
                batch.slice(start, MAX_SLICE_ROWS)
                for start in range(0, len(batch), MAX_SLICE_ROWS)
            )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return map_batches(df, lambda batches: map(func, iter_row_slices(batches)), schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Group rows by the integer columns ``keys`` and stream each group through ``func``, sorted by ``sort_cols``."""

    def apply_per_group(batches: Batches) -> Batches:
        for _, keyed_batches in groupby(
            _split_batches_by_key(batches, keys), key=itemgetter(0)
        ):
            yield from func(map(itemgetter(1), keyed_batches))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols),
        apply_per_group,
        schema,
    )


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Pass each group to ``func`` as one batch (a tile), sorted by ``id``. The caller must keep groups small."""
    return map_sorted_groups(
        df,
        keys,
        ["id"],
        lambda batches: iter([func(pa.concat_batches(list(batches)))]),
        schema,
    )


def _split_batches_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tolist(), batch[start:stop]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Combine small batches to amortise the fixed cost of sending a batch to the JVM."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= MAX_SLICE_BYTES or len(pending) == RESULTS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_array_to_matrix(array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix with one row per value."""
    return np.frombuffer(
        b"".join(array.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(array), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(
    array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(array)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(array), -1)
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the texts as UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace. The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        # Leading or trailing whitespace produces an empty token.
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = np.concatenate([[0], np.cumsum(is_non_empty)])[
            token_lists.offsets.to_numpy()
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, in text order."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )[self.codes]
