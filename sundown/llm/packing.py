"""Pack tokenised documents into training sequences using online best-fit bin packing with a limit on open bins."""

import math
from collections import defaultdict, deque
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import Batches, map_batches, map_sorted_groups, iter_row_slices
from sundown.llm.columns import DOC_ID, TEXT, sanitize_text
from sundown.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder

CAPACITY = 4096
END_OF_DOCUMENT = 1
OPEN_BINS = 2048
PIECES_PER_LANE = 32_768
# Chunks per open bin in each wave (sorted run). At this size, a wave rarely exceeds the open bin limit.
WAVE_PER_OPEN_BIN = 2


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise documents into one row per chunk: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, as little-endian 32-bit integers. Only documents
    longer than ``capacity`` are split, into full chunks and a remainder. The tokenizer file is read on the driver and
    shipped with the job, so executors don't need access to it.

    Null and empty texts produce one chunk containing only ``end_id``. Every row is treated as a document, even if its
    id is null or duplicated. Empty input returns an empty result. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def chunk_partition(batches: Batches) -> Batches:
        # Scope the encoder to the task so that idle workers don't hold its memory during other stages.
        return map(
            partial(_chunk_batch, TokenEncoder(tokenizer_json), capacity, end_id),
            iter_row_slices(batches),
        )

    texts = docs.select(F.col(DOC_ID).cast("long"), sanitize_text().alias(TEXT))
    return map_batches(
        texts,
        chunk_partition,
        f"{DOC_ID} long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk. Its ``length`` must be between 1 and ``capacity``.

    Chunks are hash-partitioned into evenly sized lanes, each packed independently with up to ``open_bins`` open
    sequences. A lane is processed in waves sorted by descending length, so short chunks fill the gaps left by long
    ones. The result depends only on the chunks, not on the input partitioning. Only lengths go through the packing
    stage, and the assignments are joined back to the other columns, replacing any existing columns of the same name.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    chunks = materialize(
        chunks.drop("sequence_id", "offset").select(row_id, F.struct("*").alias("row"))
    )
    n_chunks = max(chunks.count(), 1)
    n_lanes = math.ceil(n_chunks / PIECES_PER_LANE)
    n_waves = math.ceil(n_chunks / n_lanes / (WAVE_PER_OPEN_BIN * open_bins))
    packing_keys = chunks.selectExpr(
        "serial",
        "xxhash64(row) AS draw",
        f"pmod(draw, {n_lanes}) AS lane",
        f"pmod(shiftright(draw, 32), {n_waves}) AS wave",
        f"{capacity} - row.length AS room",
    )
    schema = "serial long, sequence_id long, offset long"
    assignments = map_sorted_groups(
        packing_keys,
        ["lane"],
        ["wave", "room", "draw"],
        partial(_place, capacity, open_bins),
        schema,
    )
    return chunks.join(assignments.hint("shuffle_hash"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", DOC_ID, "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            f"pieces.{DOC_ID} AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class OpenBins:
    """Tracks up to ``limit`` open bins, using a bitmask with bit ``n`` set if any bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._by_space = defaultdict(deque)
        self._open = self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return (bin id, offset). Opening a new bin may evict the fullest."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a sequence of {self._capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._begun
            self._begun += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._spaces))
            self._by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._by_space[free_space].popleft()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _chunk_batch(
    encoder: TokenEncoder, capacity: int, end_id: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    end_marker = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    bytes_per_chunk = capacity * TOKEN_ID_DTYPE.itemsize
    encoded_docs = [ids + end_marker for ids in encoder.encode(rows[TEXT])]
    splits = [
        (row, start)
        for row, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), bytes_per_chunk)
    ]
    chunks = [
        encoded_docs[row][start : start + bytes_per_chunk] for row, start in splits
    ]
    row_indices, byte_offsets = np.array(splits).T
    return pa.record_batch(
        {
            DOC_ID: rows[DOC_ID].take(row_indices),
            "piece": (byte_offsets // bytes_per_chunk).astype(np.int32),
            "start": byte_offsets // TOKEN_ID_DTYPE.itemsize,
            "length": [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in chunks],
            "ids": chunks,
        }
    )


def _place(capacity: int, open_bins: int, lane: Batches) -> Batches:
    bins = OpenBins(capacity, open_bins)
    for batch in lane:
        bin_ids, offsets = np.array(
            [
                bins.place(capacity - free_space)
                for free_space in batch["room"].to_pylist()
            ]
        ).T
        sequence_ids = (batch["lane"].to_numpy() << 32) + bin_ids
        yield pa.record_batch(
            {"serial": batch["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )
