"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tarnhouse.llm.quality import (
    ABSTAIN,
    LabelModel,
    QualityModel,
    classify_quality,
    drop_low_quality,
)
from tarnhouse.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    dense_features,
    fit_calibration,
)
from tests.llm.support import make_corpus, make_edge_case_rows, make_prose
from tests.support.checks import to_multiset, rows

CLEAN_DOCS = [(seed, make_prose(seed, 4 + seed % 300)) for seed in range(400)]


def junk(seed):
    words = make_prose(seed, 90).split()
    variants = [
        " ".join(f"{word}#$%" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:3] for _ in range(40)),
    ]
    return variants[seed % len(variants)]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_quality_model_classifies_unseen_documents(spark):
    model = QualityModel.fit(
        make_corpus(spark, CLEAN_DOCS + [(n, junk(n)) for n in range(400, 480)]),
        max_training_rows=300,
    )
    unseen = make_corpus(
        spark,
        [
            (n, make_prose(n, n % 200 + 5) if n < 1100 else junk(n))
            for n in range(1000, 1140)
        ],
    )

    filtered = drop_low_quality(unseen, model)

    assert filtered.dtypes == unseen.dtypes
    assert rows(filtered, "doc_id") == [(n,) for n in range(1000, 1100)]


def test_classify_quality_rejects_only_blank_texts_in_clean_corpus(spark):
    input_rows = CLEAN_DOCS + make_edge_case_rows()

    scored = classify_quality(make_corpus(spark, input_rows))

    assert to_multiset(rows(scored, "doc_id", "kept")) == to_multiset(
        (n, bool((text or "").strip())) for n, text in input_rows
    )


def test_classify_quality_handles_empty_input(spark):
    assert rows(classify_quality(make_corpus(spark, []))) == []


def make_toxic_text(seed):
    words = make_prose(seed, 100).split()
    rng = random.Random(seed)
    for pos in rng.sample(range(100), 4):
        words[pos] = rng.choice(
            ["idiot", "Moron,", "l0ser"]
            if seed % 2
            else ["grumbok", "grumboks", "zlarf!"]
        )
    return " ".join(words)


def test_toxicity_model_generalizes_to_unlabeled_documents(spark):
    input_rows = [
        (n, make_prose(n, 100) if n % 5 else make_toxic_text(n)) for n in range(700)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (7777, 1),
    ]
    documents = make_corpus(spark, input_rows)

    model = ToxicityModel.fit(
        documents, spark.createDataFrame(labels, "doc_id LONG, toxic INT"), n_trees=5
    )
    scores = rows(model.score(documents))

    assert {"zlarf", "grumb-", "loser"} <= set(model.lexicon.terms.to_pylist())
    assert all(0 <= score <= 1 for _, score in scores)
    assert to_multiset((n, score >= 0.5) for n, score in scores) == to_multiset(
        (n, n in range(0, 700, 5)) for n, _ in input_rows
    )
    assert rows(model.score(make_corpus(spark, []))) == []


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_toxicity_model_predicts_base_rate_when_a_class_is_missing(
    spark, labels, score
):
    documents = make_corpus(spark, [(1, "a"), (2, None)])

    model = ToxicityModel.fit(
        documents, spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    )

    assert rows(model.score(documents)) == [(1, score), (2, score)]


def test_calibration_weights_tied_scores_by_count(spark):
    input_rows = (
        [(0.2, 0)] * 900
        + [(0.2, 1)] * 100
        + [(0.4, 0)] * 250
        + [(0.8, 1)] * 3
        + [(0.8, 0)]
    )
    scored = spark.createDataFrame(input_rows, "raw DOUBLE, label INT")

    curve = fit_calibration(scored).transform(scored.select("raw").distinct())

    assert dict(rows(curve)) == pytest.approx(
        {0.2: 100 / 1250, 0.4: 100 / 1250, 0.8: 0.75}
    )


def test_dense_features_match_known_values():
    texts = pa.array(["YOU are an 1diot!", "zlarf a b c d e f you", "zlarf", ""])
    lexicon = Lexicon(pa.array(["zlarf"]), np.array([[0.8], [0.0]]))

    columns = dense_features(texts, lexicon, folds=np.array([0, 0, 1, 0]))
    features = {name: values.tolist() for name, values in columns.items()}

    for name in (
        "insults",
        "capitals",
        "disguised",
        "emphatic_punctuation",
        "hostile_near_second_person",
    ):
        assert features[name] == [0.25, 0, 0, 0]
    assert features["second_person"] == [0.25, 0.125, 0, 0]
    assert features["words_heaviest"] == [0, 0.8, 0, 0]
