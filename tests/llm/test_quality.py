"""Test positive-unlabelled learning on synthetic features and texts, with held-out evaluation."""

import numpy as np
import pytest

from reelscope.llm.arrays import sigmoid
from reelscope.llm.quality import QualityModel, estimate_prior, minimise_risk
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)


def generate_mixture_samples(seed, size, prior):
    rng = np.random.default_rng(seed)
    is_positive = rng.random(size) < prior
    features = rng.normal(size=(size, 3)) + np.where(is_positive, 1.2, -1.2)[:, None]
    return np.column_stack([features, np.ones(size)]), is_positive


def over(corpus):
    return lambda statistic: statistic(corpus).mean(axis=0)


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    (positive, _), (unlabelled, _) = generate_mixture_samples(
        0, 3000, 1
    ), generate_mixture_samples(1, 3000, prior)
    estimate = estimate_prior(positive, unlabelled[:500], over(unlabelled))
    assert estimate == pytest.approx(prior, abs=0.05)
    test_features, test_labels = generate_mixture_samples(2, 3000, prior)
    weights = minimise_risk(positive, unlabelled[:500], over(unlabelled), estimate)
    assert ((test_features @ weights >= 0) == test_labels).mean() > 0.96


def test_estimated_prior_reflects_corpus_rather_than_sample():
    (positive, _), (sample, _) = generate_mixture_samples(
        0, 3000, 1
    ), generate_mixture_samples(1, 500, 0.3)
    corpus, _ = generate_mixture_samples(2, 20_000, 0.7)
    assert estimate_prior(positive, sample, over(corpus)) == pytest.approx(
        0.7, abs=0.03
    )


def test_negative_class_risk_stays_non_negative():
    """With more features than rows, the uncorrected unbiased risk would fall to ``-prior``."""
    positive, unlabelled = np.random.default_rng(3).normal(size=(2, 20, 60))
    weights = minimise_risk(positive, unlabelled, over(unlabelled), 0.5)
    unlabelled_loss, positive_loss = (
        sigmoid(x @ weights).mean() for x in (unlabelled, positive)
    )
    assert unlabelled_loss - 0.5 * positive_loss > -0.05


def junk(seed):
    words = generate_text(seed, 80).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 80][seed % 3]


def test_rejects_low_quality_text_without_negative_labels(spark):
    docs = documents(
        spark,
        (junk(n) if n % 5 == 0 else generate_text(n, 10 + n % 200) for n in range(600)),
    )
    model = QualityModel.fit(
        docs, docs.filter("doc_id % 5 IN (1, 2)"), max_examples=300
    )
    assert model.prior == pytest.approx(0.8, abs=0.08)

    high_quality = [generate_text(n, 50) for n in range(1000, 1030)] + [
        generate_text(7, 150_000)
    ]
    texts = [*high_quality, *map(junk, range(1000, 1030)), *EDGE_CASE_TEXTS]
    scores = column(
        model.score(add_conflicting_columns(documents(spark, texts), "score")), "score"
    )
    assert min(scores[:31]) >= 0.5 > max(scores[31:61])
    null_score, empty_score, _, _, original_score, duplicate_score, _ = scores[61:]
    assert (
        null_score == empty_score
        and original_score == duplicate_score
        and all(0 <= score <= 1 for score in scores)
    )


def test_rejects_nothing_without_trusted_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert set(column(QualityModel.fit(docs, docs.limit(0)).score(docs), "score")) == {
        0.5
    }
