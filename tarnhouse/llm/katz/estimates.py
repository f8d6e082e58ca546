"""Katz backoff probability estimates for the n-grams of one shard.

Let c be an n-gram's count and c* that count after Good-Turing discounting. The probability of word w given context h is
c*(h, w) / total(h) if the n-gram was seen in training. Otherwise it is backoff(h) times the probability of w given the
context without its earliest word. backoff(h) is the probability mass discounted from h divided by the lower-order mass
of the words never seen after h, so the probabilities for every context sum to 1. The mass discounted from unigrams is
the probability of the unknown word. If no mass would be discounted, the total is incremented by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.katz.chunks import Columns, concat_chunks, look_up, take
from tarnhouse.llm.katz.corpus import FIRST_WORD, UNKNOWN

# Counts above this threshold are not discounted.
MAX_DISCOUNTED = 5


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the amount to subtract from each count from 0 to ``MAX_DISCOUNTED + 1``, given the counts of counts.

    A count is not discounted unless its ratio is between 0 and 1, which may not hold in small or repetitive corpora.
    """
    discounts = [0.0] * (MAX_DISCOUNTED + 2)
    n = counts_of_counts
    correction = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED + 1] / n[1] if n[1] else 1
    for count in range(1, MAX_DISCOUNTED + 1):
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discounts[count] = count * (1 - ratio) if 0 < ratio < 1 else 0.0
    return discounts


def get_context(ngrams: Columns) -> list[np.ndarray]:
    return [ngrams[0], *ngrams[2:]]


def backoff_weights(
    counts: np.ndarray, discounts: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and backoff weight, given sums over the words observed after it."""
    totals = counts + (discounts == 0)
    return totals, np.where(discounts == 0, 1, discounts) / totals / (
        1 - lower_order_mass
    )


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata that is sent to every task.

    ``n_words[i]`` words have the count ``word_counts[i]``, sorted by descending count. N tokens have fewer than
    sqrt(2 N) distinct counts, which bounds both lists. ``losses`` holds the result of ``good_turing_discounts`` for
    each order, starting at 1.
    """

    order: int
    n_shards: int
    word_counts: list[int]
    n_words: list[int]
    losses: list[list[float]]

    @property
    def n_tokens(self) -> int:
        return sum(count * n for count, n in zip(self.word_counts, self.n_words))

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return np.array([0, *self.word_counts])[
            np.searchsorted(np.cumsum([FIRST_WORD, *self.n_words]), ids, "right")
        ]

    def loss(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array(self.losses[order - 1])[np.minimum(counts, MAX_DISCOUNTED + 1)]

    def word_probability(self, ids: np.ndarray) -> np.ndarray:
        total_discount = (
            self.loss(1, np.array(self.word_counts, np.int64)) @ self.n_words
        )
        counts = self.count_of(ids)
        return np.where(
            ids == UNKNOWN, total_discount or 1, counts - self.loss(1, counts)
        ) / (self.n_tokens + (total_discount == 0))

    def spreads(self) -> np.ndarray:
        """Return the number of salt buckets for each hot word, indexed by id.

        Hot words are the lowest ids: the reserved ones and words with more than an eighth of a shard's tokens.
        """
        threshold = max(1.0, self.n_tokens / self.n_shards / 8)
        hot_counts = takewhile(
            lambda pair: pair[0] > threshold, zip(self.word_counts, self.n_words)
        )
        return np.repeat(
            *zip(
                (self.n_shards, FIRST_WORD),
                *((math.ceil(count / threshold), n) for count, n in hot_counts),
            )
        )

    def shard_of(self, previous_ids: np.ndarray, *salts: np.ndarray) -> np.ndarray:
        """Assign n-grams or contexts to shards by the word before the predicted one, which their lower orders share.

        If that word is hot, the ``salts`` select one of its shards.
        """
        hashes = _hash_rows(previous_ids)
        bucket_counts = self.spreads().astype(np.uint32)
        hot_rows = np.flatnonzero(previous_ids < len(bucket_counts))
        hashes[hot_rows] += (
            _hash_rows(*take([previous_ids, *salts], hot_rows))
            % bucket_counts[previous_ids[hot_rows]]
        )
        return (hashes % self.n_shards).astype(np.int64)


def _hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed 32-bit hash of each row, using Fibonacci hashing."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.view(np.uint64)
        hashes *= 0x9E3779B97F4A7C15
    return (hashes >> 32).astype(np.uint32)


class Shard:
    """The ``counts`` and ``contexts`` tables for the n-grams whose last two words map to one shard."""

    def __init__(self, summary: ModelSummary, tables: pa.Table):
        self._summary, self._tables = summary, tables

    def table(self, kind: str, order: int) -> list[np.ndarray]:
        return concat_chunks(
            self._tables.filter(
                (pc.field("kind") == kind) & (pc.field("order") == order)
            )["chunk"]
        )

    def probability(self, ngrams: Columns, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of each n-gram's token given the preceding ``order - 1`` words.

        Also returns the highest order at which this shard has the token's context. Longer contexts get a backoff weight
        of 1. That weight is final unless they end in a hot word, in which case they may exist in other shards.
        """
        if order == 1:
            return self._summary.word_probability(ngrams[1]), np.ones_like(ngrams[1])
        [counts] = look_up(self.table("counts", order), ngrams[:order], [0])
        totals, backoffs = look_up(
            self.table("contexts", order), get_context(ngrams[:order]), [0, 1.0]
        )
        probabilities = (counts - self._summary.loss(order, counts)) / np.maximum(
            totals, 1
        )
        matched_orders = np.full(len(counts), order)
        unseen = np.flatnonzero(counts == 0)
        if len(unseen):
            lower_order_probs, lower_matched_orders = self.probability(
                take(ngrams, unseen), order - 1
            )
            probabilities[unseen] = backoffs[unseen] * lower_order_probs
            matched_orders[unseen] = np.where(
                totals[unseen] > 0, order, lower_matched_orders
            )
        return probabilities, matched_orders
