import zlib

import pyarrow.parquet as pq
import pytest

from sundown.llm import queries, queries_sql
from sundown.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, sql_frame


def test_query_matches_sql_and_balances_shards(spark, small):
    shards = queries.balanced_shards(spark, small).toArrow()
    expected = run_sql(small, queries_sql.SHARD_ASSIGNMENTS_SQL)
    assert_same_rows(shards.select(expected.column_names), expected)
    shards = shards.to_pandas().merge(
        sql_frame(small, "SELECT doc_id, text FROM documents")
    )
    assert list(shards.text_crc32) == [
        zlib.crc32(text.encode()) for text in shards.text
    ]
    shard_sizes = shards.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 16
        and (shard_sizes - shard_sizes.mean()).abs().max() <= shards["size"].max()
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [(None, "é"), (1, None), (2, ""), (3, "x" * 3000), *[(7, "copy")] * 600]
    assignments = (
        assign_shards(with_conflicting_columns(documents(spark, rows)), 8)
        .toPandas()
        .sort_values("byte_offset")
    )
    assert list(assignments["size"][:5]) == [3, 1, 1, 3001, 5] and len(
        assignments
    ) == len(rows)
    assert list(assignments.byte_offset) == list(
        assignments["size"].cumsum() - assignments["size"]
    )
    assert assignments.shard.is_monotonic_increasing and set(assignments.shard) == {
        0,
        2,
        4,
        5,
        6,
        7,
    }
    assert list(assignments.slot) == list(assignments.groupby("shard").cumcount())
    assert all(
        set(assignments[name]) == {"extra"}
        for name in CONFLICTING_COLUMNS
        if name != "size"
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_written_shards_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [(doc_id, "word " * (doc_id % 17)) for doc_id in range(200)]
    write_shards(documents(spark, reversed(rows)), str(tmp_path / "shards"), 3)
    shard_tables = [
        pq.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    assert len(shard_tables) == 3
    assert [
        (row["doc_id"], row["text"])
        for table in shard_tables
        for row in table.to_pylist()
    ] == rows
