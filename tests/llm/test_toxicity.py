"""The toxic texts and foreign-language words in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sundown.llm import queries
from sundown.llm.label_model import LabelModel
from sundown.llm.toxicity import ToxicityModel
from sundown.llm.voters import GENERAL_LABELLING_FUNCTIONS, cast_votes
from tests.llm.corpora import documents, random_words, with_conflicting_columns
from tests.support import sql_frame


def scores(spark, model: ToxicityModel, texts) -> list[float]:
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(model.score()).collect()
    ]


def make_toxic_corpus(toxic_words: list[str], num_docs: int) -> list[tuple[int, str]]:
    """Generate a corpus in which every eighth document contains three toxic words."""
    rng = random.Random(1)
    words = random_words(rng, 300)
    texts = (
        rng.choices(words, k=40) + rng.sample(toxic_words, 3 * (i % 8 == 0))
        for i in range(num_docs)
    )
    return list(enumerate(map(" ".join, texts)))


def test_held_out_accuracy(spark, medium):
    result = queries.score_toxicity(spark, medium).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    held_out = result[result.held_out].merge(sql_frame(medium, "FROM labels"))
    flag_rate = held_out.groupby("toxic").predicted.mean()
    # Some low-quality texts are labelled toxic although they only repeat a harmless word.
    assert (
        flag_rate[1] > 0.9
        and flag_rate[0] < 0.01
        and held_out.query("toxic == quality == 1").predicted.mean() > 0.97
    )


def test_classifier_generalizes_beyond_labelling_functions_without_labels(spark):
    docs_df = documents(
        spark, make_toxic_corpus(["idiot", "vile", "crap", "hate", "zorgle"], 1600)
    )
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    toxic_score, unlisted_score, clean_score = scores(
        spark, model, ["vile idiot", "Such a ZORGLE!", "a quiet day"]
    )
    assert toxic_score > 0.5 > clean_score and unlisted_score > 2 * clean_score


def test_model_learns_another_language_from_labels_despite_dirty_rows(spark):
    rows = make_toxic_corpus(["zorgle", "zorgles", "wüxt", "quuxy", "vrrz"], 800)
    near_duplicates = [
        (1000 + i, f"zorgle wüxt quuxy vrrz innocent bystander {i}") for i in range(30)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 1000))
        for doc_id, _ in rows[:400] + near_duplicates
    ]
    labels = spark.createDataFrame(
        [*labels, (0, 0), (None, 1), (500, None), (9999, 1)], "doc_id long, toxic int"
    )
    docs_df = documents(
        spark,
        [*rows, *near_duplicates, rows[0], (None, "zorgle"), (2000, None), (2001, "")],
    )
    model = ToxicityModel.train(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )
    long_text = "harmless " * 400_000
    actual = scores(
        spark,
        model,
        [
            None,
            "",
            "innocent bystander",
            long_text,
            f"{long_text}«WÜXT»,quuxy",
            "zorgle vrrz",
        ],
    )
    assert [score >= 0.5 for score in actual] == [False] * 4 + [True] * 2 and actual[
        0
    ] == actual[1] > 0


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    model = ToxicityModel.train(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert (
        scores(spark, model, []) == []
        and scores(spark, model, ["a quiet day"])[0] < 0.5
    )


def test_labelling_functions_match_whole_words_and_patterns():
    texts = ["You are such an IDIOT!!!", "skill and idioms", "thanks, s**t", ""]
    vote_masks = cast_votes(GENERAL_LABELLING_FUNCTIONS, pa.array(texts)).to_pylist()
    matched = [
        [
            lf.name
            for bit, lf in enumerate(GENERAL_LABELLING_FUNCTIONS)
            if mask >> bit & 1
        ]
        for mask in vote_masks
    ]
    assert matched == [
        ["insults", "accusation", "outburst"],
        [],
        ["courtesy", "masked_word"],
        [],
    ]


def test_label_model_recovers_accuracies_and_correlation_without_labels(spark):
    rng = np.random.default_rng(2)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.5, 0.8, 0.6, 0.3, 0.3],
        [0.02, 0.05, 0.01, 0.1, 0.03, 0.15, 0.15],
    )
    votes = rng.random(rates.shape) < rates
    votes[:, 6] = np.where(rng.random(len(y_true)) < 0.9, votes[:, 5], votes[:, 6])
    vote_masks, inverse, counts = np.unique(
        votes @ (1 << np.arange(7)), return_inverse=True, return_counts=True
    )
    model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), np.ones(7)
    )
    assert model.prior == pytest.approx(0.2, abs=0.02) and (
        model.parents[6] == 5 or model.parents[5] == 6
    )
    assert list(model.precisions) == pytest.approx(
        list(y_true @ votes.astype(int) / votes.sum(axis=0)), abs=0.05
    )
    assert (
        model.correlations[5, 6] == pytest.approx(0.9, abs=0.02)
        and abs(model.correlations[0, 1]) < 0.05
    )
    assert ((model.posteriors(vote_masks)[inverse] > 0.5) == y_true).mean() > 0.96
    posterior_df = spark.createDataFrame(vote_masks.tolist(), "long").select(
        model.posterior_column(F.col("value"))
    )
    assert [row[0] for row in posterior_df.collect()] == pytest.approx(
        list(model.posteriors(vote_masks))
    )
