import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sundown.llm import mixing, queries
from sundown.llm.domains import DomainClassifier
from sundown.llm.mixing import Mixture, MixtureTargets
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.support import sql_frame

SCHEMA = "doc_id long, text string, source string, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build short texts whose mostly shared vocabulary makes their domain ambiguous. Half come from one source."""
    rng = random.Random(1)
    shared_vocab = random_words(rng, 60)
    domain_vocab = {domain: random_words(rng, 15) for domain in ("code", "law", "news")}
    rows = []
    for doc_id in range(4000):
        domain, source = rng.choices(list(domain_vocab), [1, 2, 7])[0], rng.choice(
            ["hot", "hot", "cold", None]
        )
        words = rng.choices(shared_vocab + domain_vocab[domain], k=rng.randint(3, 12))
        rows.append((doc_id, " ".join(words), source, domain))
    rows += [(None, None, None, None), (5000, "", "empty", None), rows[1], rows[1]]
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).cache()


@pytest.fixture(scope="module")
def classifier(corpus):
    return DomainClassifier.train(corpus, corpus.where("doc_id % 2 = 0"))


def test_query_meets_mixture_targets(spark, small):
    rates = (
        queries.compute_mixture_rates(spark, small)
        .toPandas()
        .merge(sql_frame(small, "SELECT doc_id, text FROM documents"))
    )
    assert list(rates.n_tokens) == [len(text.encode().split()) for text in rates.text]
    assert rates.rate.between(0, 1).all() and set(rates.copies) == {0, 1}
    shares = rates.rate * rates.n_tokens / (0.5 * rates.n_tokens.sum())
    assert (
        pd.DataFrame(list(rates.posteriors))[queries.LOW_QUALITY] * shares
    ).sum() == pytest.approx(0.05, abs=1e-3)
    weights = np.sqrt(rates.groupby("source").n_tokens.sum())
    assert list(shares.groupby(rates.source).sum()) == pytest.approx(
        list(weights / weights.sum()), abs=1e-3
    )


def test_sample_true_domain_distribution_matches_targets(corpus, classifier):
    mixture = Mixture.fit(
        corpus,
        classifier,
        MixtureTargets({"code": 0.3, "law": 0.3, "absent": 0.2}, {"hot": 0.2}),
    )
    assert (
        np.abs(mixture.expected - mixture.wanted).max()
        <= 5e-4 * mixture.wanted[:3].sum()
    )
    assert all(
        abs(row.expected - row.wanted) <= 5e-4 * mixture.wanted.sum()
        for row in mixture.sources.collect()
    )
    sample = mixture.sample(corpus)
    assert sample.columns == corpus.columns
    sample = sample.toPandas()
    shares = sample.text.str.split().str.len() / mixture.wanted[:3].sum()
    assert dict(shares.groupby(sample.domain).sum()) == pytest.approx(
        {"code": 0.3, "law": 0.3, "news": 0.4}, abs=0.04
    )
    assert shares[sample.source == "hot"].sum() == pytest.approx(0.2, abs=0.02)


def test_rates_stay_within_bounds_for_infeasible_targets(corpus, classifier):
    mixture = Mixture.fit(
        corpus, classifier, MixtureTargets({"code": 0.9}, max_rate=1.5), max_steps=6
    )
    rates = mixture.rate_documents(corpus).toPandas()
    assert len(rates) == corpus.count() and (rates.rate.min(), rates.rate.max()) == (
        0,
        1.5,
    )
    assert {row.source for row in mixture.sources.collect()} == {
        "hot",
        "cold",
        "empty",
        None,
    }
    assert 0.12 < mixture.expected[0] / rates.n_tokens.sum() < 0.2


def test_many_identical_sources_get_equal_rates(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "'one two three' AS text", "STRING(id) AS source"
    )
    classifier = DomainClassifier.train(docs, docs.withColumn("domain", F.lit(None)))
    rates = (
        Mixture.fit(docs, classifier, MixtureTargets(budget=0.5, max_rate=1.0))
        .rate_documents(docs)
        .toPandas()
    )
    assert (len(rates), rates.rate.min(), rates.rate.max()) == pytest.approx(
        (1000, 0.5, 0.5)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_high_cardinality_sources_meet_target_shares(
    spark, corpus, classifier, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr(mixing, "NUMBERS_PER_TASK", 20_000)
    texts = [row.text for row in corpus.where("text != ''").select("text").collect()]
    source_names = (
        [f"site{i}" for i in range(3000) for _ in range(1 + i % 4)]
        + ["hot"] * 5000
        + [None] * 50
    )
    docs = spark.createDataFrame(
        [(i, texts[i % len(texts)], name, None) for i, name in enumerate(source_names)],
        SCHEMA,
    )
    mixture = Mixture.fit(
        docs, classifier, MixtureTargets({"code": 0.15}, {"hot": 0.2}, budget=0.5)
    )
    rates = (
        mixture.rate_documents(docs)
        .select("document.source", "n_tokens", "rate", "posterior")
        .toPandas()
    )
    assert len(rates) == len(source_names)
    shares = rates.rate * rates.n_tokens / (0.5 * rates.n_tokens.sum())
    source = rates.source.fillna("null")
    weights = np.sqrt(rates.n_tokens.groupby(source).sum().drop("hot"))
    target_shares = pd.Series({**(0.8 * weights / weights.sum()), "hot": 0.2})
    assert (shares.groupby(source).sum() / target_shares - 1).abs().max(
        skipna=False
    ) < 0.01
    assert (shares * rates.posterior.str[0]).sum() == pytest.approx(0.15, abs=5e-4)
    assert mixture.rate_documents(docs.withColumn("source", F.lit("unseen"))).where(
        "rate >= 0"
    ).count() == len(source_names)


def test_handles_missing_labels_null_text_and_empty_input(spark, corpus):
    classifier = DomainClassifier.train(
        corpus, corpus.withColumn("domain", F.lit(None))
    )
    assert classifier.domains == ["all"]
    for rows in ([], [(1, None, None, None)], [(1, "word " * 500_000, "only", None)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert Mixture.fit(docs, classifier, MixtureTargets(budget=2)).sample(
            docs
        ).count() == 2 * len(rows)
