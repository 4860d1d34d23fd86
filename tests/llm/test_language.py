import random
import zlib
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from sundown.llm import queries
from sundown.llm.byte_network import ByteNetwork
from sundown.llm.language import LanguageModel, filter_by_language_score
from tests.llm.corpora import documents, random_words, with_conflicting_columns
from tests.support import sql_frame

ALPHABETS = {"early": "abcdefgh", "late": "efghstuv", "greek": "αβγδεζηθ"}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(random_words(random.Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 60, seed), language)
        for seed in range(1, 30)
        for language in ALPHABETS
    ]
    rows += [(None, None, "none"), (99, "123", "digits"), (100, "abc", None)]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return LanguageModel.train(with_conflicting_columns(labelled_df))


def test_held_out_accuracy(spark, small):
    result = (
        queries.predict_languages(spark, small)
        .toPandas()
        .merge(sql_frame(small, "FROM documents"), "outer")
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()


def test_predict_handles_edge_cases_and_scores_end_of_long_text(spark, model):
    assert model.languages == sorted(ALPHABETS)
    long_text = f"{generate_text('early', 200_000)} {generate_text('late', 300_000)}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        generate_text("greek", 3).upper(),
        long_text,
        generate_text("early", 40),
        generate_text("early", 40),
    ]
    predictions = [
        row[0]
        for row in documents(spark, enumerate(texts))
        .coalesce(1)
        .select(model.predict())
        .collect()
    ]
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "greek",
        "late",
        "early",
        "early",
    ]
    assert predictions[0].score == 0 and predictions[4].score == pytest.approx(
        0.6, abs=0.02
    )
    assert predictions[5].score == pytest.approx(predictions[6].score)


def test_filter_drops_only_low_confidence_documents(spark, model):
    mixed_text = " ".join(
        [
            generate_text("early", 600),
            generate_text("late", 600),
            generate_text("greek", 300),
        ]
    )
    rows = [
        (1, generate_text("late", 50)),
        (1, generate_text("late", 50)),
        (None, generate_text("early", 9)),
        (2, mixed_text),
        (3, None),
        (4, "?"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1, None]
    untrained_model = LanguageModel.train(docs.withColumn("lang", F.lit(None)))
    assert {
        row[0].lang_pred for row in docs.select(untrained_model.predict()).collect()
    } == {"und"}
    assert (
        filter_by_language_score(docs, untrained_model).count() == 4
        and filter_by_language_score(docs.limit(0), model).count() == 0
    )


def test_mixed_mode_keeps_multilingual_documents(spark, model):
    mixed_text = " ".join(
        [
            generate_text("early", 600),
            generate_text("late", 600),
            generate_text("greek", 300),
        ]
    )
    docs = documents(
        spark, [(1, generate_text("late", 50)), (2, mixed_text), (3, None), (4, "?")]
    )
    single_pred, mixed_pred, null_pred, _ = (
        row[0] for row in docs.select(model.predict()).collect()
    )
    assert (
        mixed_pred.score < 0.5
        and mixed_pred.recognised > 0.95
        and single_pred.recognised > 0.95
        and null_pred.recognised == 0
    )
    filtered_df = filter_by_language_score(
        docs.withColumn("recognised", F.lit(-1)), model, mixed=True
    )
    assert [(row.doc_id, row.recognised) for row in filtered_df.collect()] == [
        (1, -1),
        (2, -1),
    ]


@pytest.mark.parametrize("learned", [["en"], ["de", "en"], ["de", "en", "es"]])
def test_filter_drops_unseen_languages_and_gibberish(spark, small, learned):
    high_quality_df = queries.read_corpus_table(spark, small, "labels").where(
        "quality = 1"
    )
    docs = queries.read_corpus_table(spark, small)
    model = LanguageModel.train(
        docs.where(F.col("lang").isin(learned)).join(high_quality_df, "doc_id", "anti")
    )
    docs = docs.join(high_quality_df, "doc_id", "semi").select("doc_id", "text", "lang")
    text_by_lang = dict(
        docs.groupBy("lang").agg(F.max_by("text", F.length("text"))).collect()
    )
    mixed_text = " ".join(
        word
        for words in zip(*(text_by_lang[lang].split() for lang in learned))
        for word in words
    )
    # The gibberish is synthetic test data.
    gibberish = " ".join(
        random_words(random.Random(1), 60, "abcdefghijklmnopqrstuvwxyz")
    )
    rows = [
        (-1, mixed_text, "mixed"),
        (-2, gibberish, "gibberish"),
        (-3, generate_text("greek", 60), "greek"),
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    retained_ids = {
        row.doc_id
        for row in filter_by_language_score(docs, model, mixed=True).collect()
    }
    assert "fr" in text_by_lang and retained_ids == {
        row.doc_id for row in docs.collect() if row.lang in [*learned, "mixed"]
    }
    assert {
        row.doc_id for row in filter_by_language_score(docs, model).collect()
    } <= retained_ids


def test_emails_urls_and_keys_do_not_skew_short_text_prediction(spark, model):
    # The email address, URL and key are synthetic test data.
    noise = "abcd.dcba@cab.bad.ad abc://dab.cad/badcab 0abcdabbacadabcdbadcabddcabbadac"
    texts = [f"{generate_text('late', 4)} {noise}", noise]
    predictions = documents(spark, enumerate(texts)).select(model.predict()).collect()
    assert [row[0].lang_pred for row in predictions] == ["late", "early"]


def test_filter_fills_null_languages_in_single_udf_pass(spark, model):
    rows = [
        (1, generate_text("late", 50), None),
        (2, generate_text("greek", 50), None),
        (3, generate_text("late", 50), "own"),
        (4, "?", None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    filtered_df = filter_by_language_score(
        docs.withColumn("lang_pred", F.lit(0)), model
    )
    assert [(row.lang, row.lang_pred) for row in filtered_df.collect()] == [
        ("late", 0),
        ("greek", 0),
        ("own", 0),
    ]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(97, 105, (6, 20)).astype(np.uint8)
    labels = np.arange(6) % 3
    network = ByteNetwork(
        *(rng.normal(0, 0.3, shape) for shape in [(256, 8), (32, 6), 6, (6, 3), 3])
    )
    directions = [rng.standard_normal(param.shape) for param in astuple(network)]

    def compute_loss(step: float) -> float:
        perturbed = ByteNetwork(
            *(
                param + step * direction
                for param, direction in zip(astuple(network), directions)
            )
        )
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    slope = sum(
        (grad * direction).sum()
        for grad, direction in zip(network.gradients(windows, labels), directions)
    )
    assert slope == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-4
    )
