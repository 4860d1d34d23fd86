from sundown.llm import queries, queries_sql
from sundown.llm.line_dedup import build_keep_bitmaps, remove_duplicate_lines
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

BOILERPLATE_LINE = "Subscribe to our newsletter"


def run_line_dedup(spark, rows):
    return sorted(
        map(tuple, remove_duplicate_lines(documents(spark, rows)).collect()), key=repr
    )


def test_query_matches_sql(spark, small):
    expected = run_sql(small, queries_sql.DEDUPLICATED_LINES_SQL)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.deduplicated_lines(spark, small), expected)


def test_duplicate_line_normalization_and_thresholds(spark):
    too_short = "😀" * 19
    min_length = "é" * 19 + "A"
    accented = "É" * 20
    in_two_docs = "this one is in two documents"
    rows = [
        (
            1,
            f" \t{BOILERPLATE_LINE.upper()}\r\n{too_short}\n{min_length}\n{accented}\n{in_two_docs}\n{in_two_docs}",
        ),
        (
            2,
            f"{BOILERPLATE_LINE}\n{too_short}\n{min_length.lower()}\n{accented}\n{in_two_docs}\n",
        ),
        (
            3,
            f"{BOILERPLATE_LINE}\n{too_short}\n{min_length}\n{accented.lower()}\n{BOILERPLATE_LINE}",
        ),
        (4, f" {BOILERPLATE_LINE}"),
    ]
    expected = [
        (1, f"{too_short}\n{accented}\n{in_two_docs}\n{in_two_docs}"),
        (2, f"{too_short}\n{accented}\n{in_two_docs}\n"),
        rows[2],
        rows[3],
    ]
    assert run_line_dedup(spark, rows) == expected


def test_handles_null_ids_duplicate_rows_and_empty_texts(spark):
    rows = [
        (None, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, f"own\n{BOILERPLATE_LINE}"),
        (2, BOILERPLATE_LINE),
        (5, None),
        (6, ""),
    ]
    assert run_line_dedup(spark, rows) == sorted(
        [(None, ""), (1, ""), (1, ""), (1, "own"), *rows[4:]], key=repr
    )
    assert run_line_dedup(spark, rows[1:]) == sorted(rows[1:], key=repr)
    remaining_rows = remove_duplicate_lines(
        documents(spark, [*rows, (0, f"\n{BOILERPLATE_LINE}\n ")]), keep_emptied=False
    ).collect()
    assert (
        sorted(row.doc_id for row in remaining_rows) == [1, 2, 5, 6]
        and run_line_dedup(spark, []) == []
    )


def test_updates_n_chars_when_lines_are_removed(spark):
    rows = [
        (1, f"é😀\n{BOILERPLATE_LINE}", 30),
        (2, BOILERPLATE_LINE, None),
        (3, BOILERPLATE_LINE, 27),
        (4, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    result_df = remove_duplicate_lines(docs)
    assert result_df.dtypes == docs.dtypes
    assert sorted(result_df.collect()) == [(1, "é😀", 2), (2, "", 0), *rows[2:]]


def test_line_shared_by_all_documents_is_kept_only_in_last(spark):
    rows = [
        (doc_id, f"{BOILERPLATE_LINE}\nthe own line of document {doc_id}")
        for doc_id in range(3000)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = remove_duplicate_lines(docs)
    assert result_df.columns == docs.columns
    texts = {row.doc_id: row.text for row in result_df.collect()}
    assert texts == {
        doc_id: text if doc_id == 2999 else text.split("\n")[1] for doc_id, text in rows
    }


def test_keep_bitmaps_are_sparse_for_long_documents(spark):
    lines = [f"line number {i} of the long one" for i in range(20_000)]
    lines[0] = lines[63] = lines[12_800] = BOILERPLATE_LINE
    rows = [(1, "\n".join(lines)), (2, BOILERPLATE_LINE), (3, BOILERPLATE_LINE)]
    bitmaps = {
        row.doc_id: row.keep
        for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert bitmaps == {1: {0: 2**63 - 2, 200: -2}, 2: {0: -2}}
    assert run_line_dedup(spark, rows)[0] == (
        1,
        "\n".join(line for line in lines if line != BOILERPLATE_LINE),
    )
