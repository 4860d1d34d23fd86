import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sundown.llm import packing, queries
from sundown.llm.packing import (
    OpenBins,
    chunk_documents,
    assemble_sequences,
    pack_chunks,
)
from sundown.llm.tokens import (
    TOKEN_ID_DTYPE,
    LETTERS,
    PUNCTUATION_MARKS,
    TokenEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import sql_frame

FRAGMENTS = [
    *PUNCTUATION_MARKS,
    *" \t\n\v\x1c ́̌'<>_1İΣJ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "Word",
    " the ",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.sampled_from(LETTERS) | st.text(max_size=3),
    max_size=25,
).map("".join)


def tokenize_texts(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(packed_pdf, capacity: int) -> None:
    packed_pdf = packed_pdf.sort_values("offset")
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset == end_offsets - packed_pdf.length
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text()
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_token_ids_match(texts):
        actual = [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_query_packs_all_tokens_with_near_minimal_sequence_count(spark, small):
    docs = sql_frame(small, "FROM documents")
    packed_pdf = queries.packed_sequences(spark, small).toPandas()
    expected = set()
    for doc_id, ids in zip(docs.doc_id, tokenize_texts(queries.TOKENIZER, docs.text)):
        for i, chunk in enumerate(
            np.split(
                np.array([*ids, 1], TOKEN_ID_DTYPE), range(4096, len(ids) + 1, 4096)
            )
        ):
            expected.add((doc_id, i, i * 4096, len(chunk), zlib.crc32(chunk.tobytes())))
    actual = list(
        packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
            index=False, name=None
        )
    )
    assert sorted(actual) == sorted(expected)
    assert_contiguous(packed_pdf, 4096)
    assert (
        packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 4096 + 1
    )


def test_open_bins_match_naive_best_fit():
    rng, bins, reference_bins, num_bins = random.Random(1), OpenBins(50, 4), [], 0
    for length in (rng.randint(1, 50) for _ in range(3000)):
        candidates = [entry for entry in reference_bins if entry[0] >= length]
        free_space, bin_id = min(
            candidates, key=lambda entry: entry[0], default=(50, num_bins)
        )
        num_bins, reference_bins = max(num_bins, bin_id + 1), [
            entry for entry in reference_bins if entry[1] != bin_id
        ]
        if free_space > length:
            if len(reference_bins) == 4:
                reference_bins.remove(min(reference_bins, key=lambda entry: entry[0]))
            reference_bins.append((free_space - length, bin_id))
        assert bins.place(length) == (bin_id, 50 - free_space)
    with pytest.raises(ValueError):
        bins.place(51)


def test_packed_sequences_round_trip_edge_case_documents(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 15),
        (5, "a " * 16),
    ]
    rows += [(6, "very long text. " * 3000)]
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    packed_df = pack_chunks(
        chunk_documents(
            with_conflicting_columns(documents(spark, rows)), tokenizer_path, 16
        ),
        16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    actual = [
        (row.doc_id, row.start, sequences[row.sequence_id][row.offset :][: row.length])
        for row in chunks
    ]
    expected = [
        (doc_id, start, [*ids, 1][start : start + 16])
        for (doc_id, _), ids in zip(
            rows, tokenize_texts(queries.TOKENIZER, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        pack_chunks(chunk_documents(documents(spark, []), tokenizer_path)).count() == 0
    )


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 12_000)
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "1 + pmod(hash(id), 100) AS length", "'old' AS offset"
    )
    baseline, actual = (
        pack_chunks(chunks_df.repartition(n), 100, 64).toPandas().sort_values("doc_id")
        for n in (1, 7)
    )
    assert baseline.to_numpy().tolist() == actual.to_numpy().tolist() and set(
        baseline.sequence_id // 2**32
    ) == {0, 1, 2}
    assert_contiguous(baseline, 100)
