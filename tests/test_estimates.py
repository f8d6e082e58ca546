"""Test approximate aggregations against exact results, and evaluate models on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import ceil

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from tarnhouse.plans.documents.categories import train_category_model
from tarnhouse.plans.flights.models import LateArrivalModel, label_arrivals
from tarnhouse.queries import documents, feed, flights
from tarnhouse.sources.dataset import load
from tests.support.checks import rows
from tests.support.pdfs import make_pdf
from tests.support.tables import make_event_line, flight, make_line_rows, write_dataset

BEFORE_TRAINING = date(2020, 6, 30)
AFTER_TRAINING = date(2020, 7, 1)


@pytest.fixture
def chance():
    return random.Random(11)


def compute_roc_auc(scores, is_positive):
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, tmp_path, chance):
    sizes = {"A": 1, "B": 2, "C": 70, " c": 100, "D": 20_000}
    delays = {
        dest: sorted(int(chance.expovariate(0.001)) - 50 for _ in range(size))
        for dest, size in sizes.items()
    }
    reports = [
        flight(dest=dest, arr_delay=delay) for dest in delays for delay in delays[dest]
    ]
    reports += [
        flight(dest="A", cancelled=1),
        flight(dest="A", arr_delay=None),
        flight(dest=None),
    ]
    chance.shuffle(reports)

    actual = rows(
        flights.route_delay_percentiles_approx(
            spark, write_dataset(spark, tmp_path, flights=reports)
        )
    )

    assert {dest: n_flights for _, dest, n_flights, *_ in actual} == sizes
    for _, dest, size, *estimates in actual:
        for per_mille, estimate in zip((500, 900, 990), estimates):
            low, high = (
                ceil(Fraction(per_mille + error, 1000) * size) for error in (-5, 5)
            )
            assert estimate in delays[dest][low - 1 : high]


def test_approx_active_traveller_counts_are_within_five_percent(
    spark, tmp_path, chance
):
    days = [date(2021, 1, 1) + timedelta(offset) for offset in (0, 1, 6, 7, 27, 28, 70)]
    visits = [
        (chance.choice(days[:-1]), f"T{chance.randrange(20_000)}")
        for _ in range(30_000)
    ] + [(days[-1], "T1")]
    event_lines = [
        make_event_line(n, ts=f"{day}T23:59:59", traveller_no=traveller)
        for n, (day, traveller) in enumerate(visits)
    ]
    files = {
        "a.json": event_lines,
        "resent.json": [
            *event_lines[:100],
            "junk",
            make_event_line(-1, traveller_no=None),
        ],
    }

    actual = rows(
        feed.active_travellers_approx(
            spark, write_dataset(spark, tmp_path, feed_lines=make_line_rows(files))
        )
    )

    assert {day: n_events for day, n_events, *_ in actual} == Counter(
        day for day, _ in visits
    )
    for window_end, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact_count = len(
                {
                    traveller
                    for day, traveller in visits
                    if 0 <= (window_end - day).days < window_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_finds_frequent_travellers_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, chance
):
    exact_counts = Counter(
        {
            "AGENCY": 10_000,
            "ABOVE": 201,
            "BELOW": 119,
            **{f"T{i}": 1 for i in range(29_680)},
        }
    )
    accounts = chance.sample(list(exact_counts.elements()), exact_counts.total())
    event_lines = [
        make_event_line(None, traveller_no=f" {account.lower()}")
        for account in accounts
    ]
    files = {
        "a.json": [*event_lines, "junk", *[make_event_line(1, traveller_no=" ")] * 500]
    }

    actual = rows(
        feed.frequent_travellers_approx(
            spark, write_dataset(spark, tmp_path, feed_lines=make_line_rows(files))
        )
    )

    assert actual == [
        (account, pytest.approx(exact_counts[account], abs=40), 40_000)
        for account in ("ABOVE", "AGENCY")
    ]


def test_late_arrival_model_beats_carrier_late_rate_baseline(spark, sample_data):
    reports = pd.read_parquet(f"{sample_data}/flights.parquet").dropna(
        subset=["arr_delay", "fl_date"]
    )
    training = reports[(reports.cancelled == 0) & (reports.fl_date < AFTER_TRAINING)]
    was_late = training.arr_delay >= 15

    scored = flights.late_arrival_model(spark, sample_data).toPandas()

    baseline_scores = scored.op_carrier.map(
        was_late.groupby(training.op_carrier).mean()
    ).fillna(was_late.mean())
    assert compute_roc_auc(scored.late_probability, scored.is_late) >= compute_roc_auc(
        baseline_scores, scored.is_late
    )
    assert scored.late_probability.mean() == pytest.approx(was_late.mean(), abs=0.05)


def test_late_arrival_training_converges(spark, sample_data, monkeypatch):
    runs, original_fit = [], LogisticRegression.fit

    def fit_spy(estimator, train_df):
        model = original_fit(estimator, train_df)
        runs.append((model.summary.objectiveHistory, estimator.getMaxIter()))
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)

    model = LateArrivalModel.fit(
        label_arrivals(load(spark, sample_data, "flights")), n_features=1 << 15
    )

    ((losses, max_iter),) = runs
    assert len(losses) < max_iter and losses[-1] == pytest.approx(losses[-2], rel=1e-4)
    assert model.regression.numFeatures == 1 << 15


def test_late_arrival_scores_depend_only_on_schedule_features(spark, tmp_path, chance):
    def make_training_flight(dep_time, late_rate):
        return flight(
            BEFORE_TRAINING,
            crs_dep_time=dep_time,
            distance=500,
            arr_delay=30 * (chance.random() < late_rate),
        )

    train_rows = [
        make_training_flight(*params)
        for params in ((700, 0.1), (2000, 0.6))
        for _ in range(500)
    ]
    schedules = [
        {"crs_dep_time": 700, "arr_delay": 500},
        {"crs_dep_time": 700, "arr_delay": 0},
        {"crs_dep_time": 2000},
        {
            "op_carrier": None,
            "origin": "new",
            "month": None,
            "crs_dep_time": -5,
            "distance": 0,
        },
    ]
    test_rows = [
        flight(AFTER_TRAINING, op_carrier_fl_num=i, **schedule)
        for i, schedule in enumerate(schedules)
    ]

    scored_df = flights.late_arrival_model(
        spark, write_dataset(spark, tmp_path, flights=train_rows + test_rows)
    )

    late, on_time, evening, unseen = (
        score for _, score in rows(scored_df, "op_carrier_fl_num", "late_probability")
    )
    assert late == on_time < 0.25 < 0.45 < evening
    assert 0 < unseen < 1


@pytest.mark.parametrize(
    ("past", "score"), [([], 0.5), ([flight(BEFORE_TRAINING)], 0.0)]
)
def test_late_arrival_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, past, score
):
    data_dir = write_dataset(spark, tmp_path, flights=[*past, flight(AFTER_TRAINING)])
    assert rows(flights.late_arrival_model(spark, data_dir), "late_probability") == [
        (score,)
    ]


def test_claim_category_model_beats_majority_class_baseline(spark, sample_data):
    labelled = (
        documents.claim_category_model(spark, sample_data)
        .toPandas()
        .dropna(subset=["category"])
    )

    accuracy = (labelled.category == labelled.predicted_category).mean()
    assert accuracy > labelled.category.value_counts(normalize=True).max() + 0.25


def test_word_ids_do_not_collide_in_large_vocabulary(spark, house):
    letters_df = spark.range(70_000).selectExpr(
        "concat('CL', id) AS claim_ref",
        "translate(string(id), '0123456789', 'abcdefghij') AS doc_text",
        "if(id % 2 = 0, 'delay', 'refund') AS category",
    )

    category_counts_df = (
        train_category_model(house, letters_df).groupBy("word_id").count()
    )

    assert category_counts_df.where("count = 1").count() == 70_000


@pytest.mark.parametrize("has_examples", [True, False])
def test_category_prediction_uses_all_letters_of_a_claim(spark, tmp_path, has_examples):
    # Synthetic claims: claim_ref -> (filing year, category, letter texts).
    training_claims = {
        "CL1": (2019, "baggage", ["lost suitcase"]),
        "CL2": (2019, " Delay", ["waited hours"]),
    }
    claims = {
        "CL3": (2021, " Delay", ["Suitcase LOST"]),
        "CL4": (2019, None, ["suitcase", "waited for hours", "still waited"]),
        "CL5": (2021, "baggage", [""]),
        **(training_claims if has_examples else {}),
    }
    tables = defaultdict(list)
    for ref, (year, category, texts) in claims.items():
        tables["claims"].append(
            {"claim_ref": ref, "filed_at": datetime(year, 1, 1), "category": category}
        )
        for text in texts:
            file_no = len(tables["stage_files"])
            tables["stage_files"].append(
                (
                    file_no,
                    f"{ref}_{file_no}.pdf",
                    datetime(year, 1, 1),
                    make_pdf([text]),
                )
            )

    actual = rows(
        documents.claim_category_model(spark, write_dataset(spark, tmp_path, **tables))
    )

    expected_cl3, expected_cl4 = ("baggage", " Delay") if has_examples else (None, None)
    assert actual == [("CL3", " Delay", expected_cl3), ("CL4", None, expected_cl4)]
