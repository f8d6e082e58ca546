import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.llm.katz import KatzModel, train_and_score
from tarnhouse.llm.katz.chunks import (
    look_up,
    pack_columns,
    sum_by,
    take,
    unpack_columns,
)
from tarnhouse.llm.katz.corpus import FIRST_WORD, START, UNKNOWN
from tarnhouse.llm.katz.estimates import Shard, get_context, good_turing_discounts
from tarnhouse.storage.scratch import new_shared_folder_path
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    make_prose,
    tokenize_words,
)
from tests.support.checks import to_multiset, rows

TRAINING_DOCS = [(i, make_prose(i, 120, vocabulary=900)) for i in range(60)] + [
    (60, "so it is " * 700)
]
HELD_OUT_DOCS = [(100 + i, make_prose(100 + i, 80)) for i in range(10)]
ID_STRATEGY = st.sampled_from([0, 1, 255, 256, 1 << 33, (1 << 40) + 1])


def fit_reference_katz(texts, order):
    """Fit a pure-Python reference Katz backoff model and return a function that gives a text's log10 probability."""

    def extract_ngrams(text):
        tokens = [0] * (order - 1) + tokenize_words(text) + [1]
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in extract_ngrams(text)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    count_freqs = Counter(
        (len(context), count)
        for context, counts in counts_by_context.items()
        for count in counts.values()
    )

    def discount_count(level, count):
        correction = 6 * count_freqs[level, 6] / count_freqs[level, 1]
        ratio = (
            (count + 1)
            * count_freqs[level, count + 1]
            / (count * count_freqs[level, count])
            - correction
        ) / (1 - correction)
        return count * ratio if count <= 5 and 0 < ratio < 1 else count

    @cache
    def get_discounted_probs(context):
        discounted = {
            word: discount_count(len(context), count)
            for word, count in counts_by_context.get(context, {}).items()
        }
        total = sum(counts_by_context.get(context, {}).values())
        total += sum(discounted.values()) == total
        return {word: count / total for word, count in discounted.items()}

    @cache
    def get_backoff_weight(context):
        lower_order_mass = (
            sum(
                get_probability(context[1:], word)
                for word in get_discounted_probs(context)
            )
            if context
            else 0
        )
        return (1 - sum(get_discounted_probs(context).values())) / (
            1 - lower_order_mass
        )

    def get_probability(context, word):
        if word in get_discounted_probs(context):
            return get_discounted_probs(context)[word]
        return get_backoff_weight(context) * (
            get_probability(context[1:], word) if context else 1
        )

    return lambda text: sum(
        math.log10(get_probability(ngram[:-1], ngram[-1]))
        for ngram in extract_ngrams(text)
    )


@pytest.fixture(scope="module")
def model(spark):
    return KatzModel.train(
        make_corpus(spark, TRAINING_DOCS),
        new_shared_folder_path(spark, "model"),
        order=4,
        shard_tokens=2000,
    )


def test_scores_match_reference_model_including_edge_cases(spark):
    input_rows = TRAINING_DOCS + HELD_OUT_DOCS + make_edge_case_rows()
    reference_scorer = fit_reference_katz(
        [
            text
            for doc_id, text in input_rows
            if doc_id is not None and not 100 <= doc_id < 200
        ],
        3,
    )

    scores = train_and_score(
        make_corpus(spark, input_rows),
        ~F.col("doc_id").between(100, 199),
        shard_tokens=4000,
    )

    assert to_multiset(rows(scores, "doc_id", "n_tokens", "score")) == to_multiset(
        (doc_id, len(tokenize_words(text)) + 1, reference_scorer(text))
        for doc_id, text in input_rows
    )


def test_loaded_model_matches_reference_when_hot_shards_are_split(spark, model):
    reference_scorer = fit_reference_katz([text for _, text in TRAINING_DOCS], 4)
    input_rows = HELD_OUT_DOCS + TRAINING_DOCS[-2:]

    scores = KatzModel.load(spark, model.folder).score(
        make_corpus(spark, input_rows), shard_tokens=100
    )

    assert to_multiset(rows(scores, "doc_id", "score")) == to_multiset(
        (n, reference_scorer(text)) for n, text in input_rows
    )


@pytest.mark.parametrize(
    "history",
    [(START, START, START), (2, 3, 4), (5, 5, 6), (300, 5, 5), (UNKNOWN, 5, 2)],
)
def test_conditional_probabilities_sum_to_one(spark, model, history):
    summary = model.summary
    tables = model.tables(spark).toArrow()
    words = np.arange(UNKNOWN, FIRST_WORD + sum(summary.n_words))
    previous, *earlier = (np.full(len(words), word) for word in history)
    shard_ids = summary.shard_of(previous, words)
    total = 0
    for shard_id in set(shard_ids):
        ngrams = take([previous, words, *earlier], shard_ids == shard_id)
        shard = Shard(summary, tables.filter(tables["shard"].to_numpy() == shard_id))
        probabilities, matched_orders = shard.probability(ngrams, 4)
        for order in (2, 3, 4):
            backoff_table = Shard(summary, tables).table("spread_contexts", order)
            probabilities *= np.where(
                matched_orders < order,
                look_up(backoff_table, get_context(ngrams[:order]), [0, 1.0])[1],
                1,
            )
        total += probabilities.sum()

    assert total == pytest.approx(1, abs=1e-12)


def test_only_frequent_words_are_split_across_shards(model):
    words = np.arange(500)

    assert len(set(model.summary.shard_of(np.full(500, FIRST_WORD), words))) > 1
    assert len(set(model.summary.shard_of(np.full(500, 400), words))) == 1


def test_good_turing_discounts_match_known_values():
    # 6 * n6 / n1 = 0.12, so a count of 1 is discounted to (2 * 30 / 100 - 0.12) / 0.88. The total discount equals n1.
    count_freqs = [0, 100, 30, 12, 6, 3, 2]
    discounts = good_turing_discounts(count_freqs)

    assert discounts[1] == pytest.approx(1 - 0.48 / 0.88)
    assert np.dot(discounts, count_freqs) == pytest.approx(100)
    assert (
        good_turing_discounts([0] * 7)
        == good_turing_discounts([0, 1, 0, 0, 0, 0, 9])
        == [0] * 7
    )


@pytest.mark.parametrize(
    "given, expected", [([], []), ([(1, "a b")], [(1, 3, 0, 0, 0.0, 0.0)])]
)
def test_train_and_score_handles_empty_training_set(spark, given, expected):
    assert (
        rows(train_and_score(make_corpus(spark, given), F.lit(False), order=2))
        == expected
    )


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(ID_STRATEGY, ID_STRATEGY, ID_STRATEGY, st.floats(0, 1)), min_size=1
    )
)
def test_chunks_handle_large_ids_without_collisions(records):
    *keys, values = columns = [np.array(column) for column in zip(*records)]
    counts = sum_by(keys, np.ones(len(records), np.int64))
    expected = Counter(record[:3] for record in records)

    assert list(zip(*unpack_columns(pack_columns(columns)))) == records
    assert look_up(counts, keys, [0])[0].tolist() == [
        expected[record[:3]] for record in records
    ]
    assert not look_up(counts, [keys[0] + 7, *keys[1:]], [0])[0].any()
