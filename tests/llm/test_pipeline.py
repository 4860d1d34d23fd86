import zlib
from collections import Counter
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sundown.llm import queries_sql
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_near_dedup import brute_force_near_duplicates
from tests.support import run_sql, sql_frame


def run_pipeline_stages(
    spark, data_dir, docs: pa.Table, labels: pa.Table
) -> dict[str, pd.DataFrame]:
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    result_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_outputs = {
        name: pd.read_parquet(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    assert result_df.count() == len(stage_outputs["packing"])
    assert all(
        list(output) == docs.column_names
        for output in list(stage_outputs.values())[:-1]
    )
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(spark, tiny, tmp_path):
    edge_cases_sql = "(VALUES (-1, NULL), (-2, ''), (-3, '1 2 3'), (-4, 'the and of that')) AS odd(doc_id, text)"
    docs = run_sql(
        tiny,
        f"SELECT *, 'extra' AS row, 1 AS kept FROM (FROM documents UNION ALL BY NAME FROM {edge_cases_sql})",
    )
    stage_outputs = run_pipeline_stages(
        spark, tmp_path, docs, run_sql(tiny, "FROM labels")
    )
    lang_filtered, cleaned, deduped, sampled, packed = stage_outputs.values()

    assert set(lang_filtered.doc_id) == set(docs["doc_id"].to_pylist()) - {-1, -2, -3}
    (tmp_path / "identified").mkdir()
    lang_filtered.to_parquet(tmp_path / "identified" / "documents.parquet")
    line_stats = sql_frame(
        tmp_path / "identified", queries_sql.DEDUPLICATED_LINES_SQL
    ).set_index("doc_id")
    assert [sha256(text.encode()).hexdigest() for text in cleaned.text] == list(
        line_stats.kept_sha256[cleaned.doc_id]
    )
    assert line_stats.n_dropped.sum() > 0 and set(cleaned.doc_id) == set(
        line_stats.index[line_stats.n_dropped < line_stats.n_lines]
    )
    assert (cleaned.n_chars == cleaned.text.str.len())[cleaned.doc_id >= 0].all()
    assert sorted(deduped.doc_id) == [
        row[0]
        for row in brute_force_near_duplicates(zip(cleaned.doc_id, cleaned.text))
        if row[3]
    ]
    assert len(deduped) < len(cleaned) and 0.35 < len(sampled) / len(deduped) < 0.65
    assert sampled.doc_id.is_unique and set(packed.doc_id) == set(
        sampled.doc_id
    ) <= set(deduped.doc_id)
    assert list(map(zlib.crc32, packed.ids)) == list(packed.ids_crc32)


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("language_id", [None, 3, 3, 4, 5, 6]),
        ("line_dedup", [1, 2, 4, 5, 6]),
        ("near_dedup", [None, 1, 2, 3, 5, 6]),
        ("mixing", None),
        ("packing", [None, 1, 2, 3, 3, 4, *[5] * 49, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tiny, stage, expected):
    shared_line = b"one line that several documents share"
    # The last text is deliberately invalid UTF-8.
    rows = [
        (None, shared_line),
        (1, None),
        (2, b""),
        (3, shared_line),
        (3, shared_line),
        (4, shared_line),
    ]
    rows += [(5, b"a " * 200_000), (6, b"a\xff")]
    docs = spark.createDataFrame(rows, "doc_id long, bytes binary")
    docs = docs.selectExpr(
        "doc_id",
        "STRING(bytes) AS text",
        "IF(doc_id > 3, 'en', NULL) AS lang",
        "lang AS source",
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, with_conflicting_columns(docs), tiny
    )
    assert (
        stage == "packing"
        or result_df.columns == with_conflicting_columns(docs).columns
    )
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert (
        id_counts == Counter(expected)
        if expected
        else id_counts < Counter(doc_id for doc_id, _ in rows)
    )


def test_empty_input_produces_empty_stage_outputs(spark, tiny, tmp_path):
    stage_outputs = run_pipeline_stages(
        spark,
        tmp_path,
        run_sql(tiny, "FROM documents LIMIT 0"),
        run_sql(tiny, "FROM labels LIMIT 0"),
    )
    assert all(output.empty for output in stage_outputs.values())
