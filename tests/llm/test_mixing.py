import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.mixing import MixConfig, round_robin_weights, mix_documents, plan_mix
from tests.llm.support import (
    make_corpus,
    nulls_last,
    make_edge_case_rows,
    tokenize_words,
)
from tests.support.checks import to_multiset, rows

RECIPE = MixConfig(round_robin_weights(5, 2, 1), budget=1.5)
SOURCES = ["hot"] * 6 + ["B", "a", "é", "", "z", "z", None]
INPUT_ROWS = [
    *((n, "w " * (1 + n * n % 97), SOURCES[n % len(SOURCES)]) for n in range(1300)),
    *[(2000, "same old words", "repeats")] * 900,
    (2001, "", "wordless"),
    *make_edge_case_rows(),
]


def compute_expected_targets(sizes):
    weights = {
        source: (5, 2, 1)[rank % 3]
        for rank, source in enumerate(sorted(sizes, key=nulls_last))
    }
    capped = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: weight * budget_per_weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(make_corpus(spark, INPUT_ROWS), RECIPE).collect()


def test_each_source_is_within_half_a_document_of_redistributed_target(plan):
    sizes = Counter()
    for _, text, *source in INPUT_ROWS:
        sizes[(*source, None)[0]] += len(tokenize_words(text))

    expected = to_multiset(
        (doc_id, len(tokenize_words(text))) for doc_id, text, *_ in INPUT_ROWS
    )
    assert to_multiset((row.doc_id, row.size) for row in plan) == expected
    for source, target in compute_expected_targets(sizes).items():
        source_rows, sampling_rate = [
            row for row in plan if row.source == source
        ], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and math.isclose(row.target, target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert sum(row.size * row.inclusion for row in source_rows) == pytest.approx(
            sampling_rate % 1 * sizes[source]
        )


def test_mix_documents_matches_plan_regardless_of_partitioning(spark, plan):
    documents = make_corpus(spark, INPUT_ROWS[::-1], n_partitions=5)

    mixed = mix_documents(documents, RECIPE)

    assert mixed.dtypes == documents.dtypes
    assert Counter(
        (row.doc_id, len(tokenize_words(row.text))) for row in mixed.collect()
    ) == Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))


def test_sampling_follows_unequal_inclusion_probabilities(spark):
    # The longest documents (16,000 of 21,000 words) are always sampled, leaving 1,700 = 0.1 * 1,000 + 0.4 * 4,000.
    input_rows = [(n, "w " * (1, 4, 16)[n % 3], "only") for n in range(3000)] + [
        (3000, "", "unwanted")
    ]
    config = MixConfig(
        lambda name, rank: F.when(name == "only", 1),
        budget=17_700 / 21_000,
        preference=lambda size: size,
    )

    by_size = (
        plan_mix(make_corpus(spark, input_rows), config)
        .groupBy("size")
        .agg(F.avg("inclusion"), F.avg("copies"))
    )

    _, inclusion_probs, avg_copies = zip(*rows(by_size))
    assert inclusion_probs == pytest.approx((0, 0.1, 0.4, 1))
    assert avg_copies == pytest.approx(inclusion_probs, abs=0.03)


@pytest.mark.parametrize(
    ("budget", "taken"), [(1.0, [0, 100, 200]), (1.5, [0, 200, 200])]
)
def test_zero_weight_source_budget_is_redistributed_up_to_cap(spark, budget, taken):
    documents = make_corpus(spark, [(n, "w " * 10, "abc"[n % 3]) for n in range(30)])

    plan = plan_mix(documents, MixConfig(round_robin_weights(0, 1, 3), budget))

    by_source = plan.groupBy("source").agg(
        F.max("target"), F.expr("sum(size * copies)")
    )
    assert rows(by_source) == list(zip("abc", taken, taken))


@pytest.mark.parametrize("weight", [-1, math.nan])
def test_plan_mix_rejects_negative_or_nan_weight(spark, weight):
    with pytest.raises(ValueError, match="negative or not finite"):
        plan_mix(
            make_corpus(spark, [(1, "w", "a"), (2, "w", "b")]),
            MixConfig(round_robin_weights(1, weight)),
        )


def test_plan_mix_handles_empty_input(spark):
    assert rows(plan_mix(make_corpus(spark, []), RECIPE)) == []
