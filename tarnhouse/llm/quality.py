"""A weakly supervised quality classifier that needs no labels (Dawid and Skene, 1979; Ratner et al., 2016).

1. Overlapping heuristics (labelling functions) each vote on every document, or abstain.
2. Expectation-maximisation uses their agreement to estimate each heuristic's accuracy on good and on bad documents. It
   needs only the corpus frequency of each vote pattern, of which there are at most 3 ** (number of heuristics).
3. The posterior given each document's votes is the soft label for a logistic regression on hashed features. This scorer
   makes the final prediction, including for documents on which the heuristics abstain or disagree.

Only the text of the bounded training sample is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    text_or_empty,
)
from tarnhouse.llm.words import Words, to_numpy_mask, iter_blocks, splitmix64_hash

GOOD, ABSTAIN, BAD = 1, 0, -1

# Each heuristic measures a fraction of a text's words. It votes good if <= the first threshold, bad if >= the second.
LABELLING_THRESHOLDS = {
    "with_symbols": (0.05, 0.25),
    "in_capitals": (0.10, 0.40),
    "without_letters": (0.10, 0.35),
    "not_plain": (0.20, 0.40),
    "same_as_previous": (0.05, 0.25),
    "in_repeated_pair": (0.30, 0.65),
    "repeated": (0.60, 0.85),
    "commonest_word": (0.15, 0.30),
}

# Smoothing term added to the word count when computing fractions, so a few words can't dominate a short text.
_PADDING_WORDS = 8

# Pseudo-counts of correct and incorrect votes per heuristic. They determine which latent class is the good one, and
# prevent a corpus with no bad documents from being split into two classes.
_PRIOR_ON_GOOD, _PRIOR_ON_BAD = (19, 1), (3, 2)

_N_DRAWS = 1 << 40
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each heuristic's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, n_documents: np.ndarray) -> LabelModel:
        """Run expectation-maximisation to convergence on vote patterns (one per row) and their frequencies."""
        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        while True:
            model = cls(
                (n_documents @ p_good + 1) / (n_documents.sum() + 2),
                _estimate_accuracies(votes, n_documents * p_good, GOOD, _PRIOR_ON_GOOD),
                _estimate_accuracies(
                    votes, n_documents * (1 - p_good), BAD, _PRIOR_ON_BAD
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good given its votes. Abstentions are ignored."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _logistic(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            - (votes == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """The scorer's weights for the hashed features, and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labellers: Mapping[str, tuple[float, float]] = LABELLING_THRESHOLDS,
        max_training_rows: int = 8000,
        n_buckets: int = 1 << 16,
    ) -> QualityModel:
        """Fit the label model on all documents, and the scorer on at most ``max_training_rows`` sampled by hash."""
        texts = limit_arrow_batch_size(select_id_and_text(documents)).filter(
            F.col("text").rlike(r"[^\x20\x09-\x0D]")
        )
        votes = texts.select("text").mapInArrow(
            partial(_compute_votes, labellers), "votes BINARY"
        )
        patterns = votes.groupBy("votes").count().toArrow().sort_by("votes")
        n_documents = patterns["count"].to_numpy()
        label_model = LabelModel.fit(
            _vote_matrix(patterns["votes"], len(labellers)), n_documents
        )

        sample_key = F.pmod(F.xxhash64("doc_id", "text"), _N_DRAWS)
        fraction = min(1.0, max_training_rows / max(1, n_documents.sum()))
        sample = (
            texts.filter(sample_key < int(fraction * _N_DRAWS))
            .orderBy(sample_key)
            .limit(max_training_rows)
            .select("text")
        )
        examples = sample.mapInArrow(
            partial(_extract_features, labellers, n_buckets),
            "votes BINARY, buckets ARRAY<INT>, values ARRAY<FLOAT>",
        ).toArrow()
        labels = label_model.posterior(_vote_matrix(examples["votes"], len(labellers)))
        return cls(label_model, _fit_scorer(examples, labels, n_buckets))

    def score(self, text: Column) -> Column:
        """Return the probability that ``text``, which must be non-null, is good. A text with no words scores 0."""
        weights = self.weights

        def score_batch(texts):
            blocks = iter_blocks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [_TextStats(block["text"]).scores(weights) for block in blocks]
                )
            )

        return F.arrow_udf(score_batch, "double")(text)


def classify_quality(
    documents: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Score each row with the given model, or with one fitted to these documents.

    Returns ``doc_id``, ``score`` and ``kept`` for every input row, including duplicates and rows with a null id.
    Identical texts get identical scores. A null text or one with no words scores 0, and empty input returns no rows.
    """
    model = model or QualityModel.fit(documents)
    scored = select_id_and_text(documents).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= min_score)


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``classify_quality`` marks as ``kept``, preserving all columns."""
    return documents.filter(
        (model or QualityModel.fit(documents)).score(text_or_empty()) >= min_score
    )


class _TextStats:
    """Word statistics for a block of texts, shared by the heuristics and the scorer."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words.of(texts)
        length = pc.utf8_length(words.distinct)
        trimmed = pc.ascii_trim(words.distinct, ".,;:!?'\"()")
        trimmed_length = pc.utf8_length(trimmed)
        self._traits = {
            "with_symbols": to_numpy_mask(
                pc.match_substring_regex(words.distinct, r"[#$%&*+<=>\\^_{|}~]|[!?]{2}")
            ),
            "in_capitals": to_numpy_mask(
                pc.and_(pc.utf8_is_upper(trimmed), pc.greater(trimmed_length, 1))
            ),
            "without_letters": ~to_numpy_mask(
                pc.match_substring_regex(words.distinct, r"\pL")
            ),
            "not_plain": ~to_numpy_mask(pc.utf8_is_alpha(trimmed))
            | to_numpy_mask(pc.greater(pc.subtract(length, trimmed_length), 1)),
            "is_short": to_numpy_mask(pc.less_equal(length, 3)),
            "ends_sentence": to_numpy_mask(pc.ends_with(words.distinct, ".")),
        }
        self._is_echo = words.codes == words.previous(words.codes, -1)
        bigram_hashes = (
            splitmix64_hash(
                words.previous(words.codes, -1) * len(words.distinct) + words.codes
            )
            >> 24
        )
        self._pair_owners, _, self._pair_counts = _tally(
            words.owners, bigram_hashes.astype(np.int64)
        )

    def votes(self, labellers: Mapping[str, tuple[float, float]]) -> pa.Array:
        """Return each text's votes, encoded as one byte per heuristic."""
        words = self._words
        n_texts = len(self._words.lengths)
        doc_indices, _, counts = _tally(words.owners, words.codes)
        metrics = {
            name: words.sums(mask[words.codes])
            for name, mask in self._traits.items()
            if name in labellers
        }
        metrics["same_as_previous"] = words.sums(self._is_echo)
        metrics["in_repeated_pair"] = words.lengths - np.bincount(
            self._pair_owners, minlength=n_texts
        )
        metrics["repeated"] = words.lengths - np.bincount(
            doc_indices, minlength=n_texts
        )
        metrics["commonest_word"] = np.zeros(n_texts, np.int64)
        np.maximum.at(metrics["commonest_word"], doc_indices, counts)

        fractions = (
            np.column_stack([metrics[name] for name in labellers])
            / (words.lengths + _PADDING_WORDS)[:, None]
        )
        good_max, bad_min = np.array(list(labellers.values())).T
        votes = np.select(
            [fractions <= good_max, fractions >= bad_min], [GOOD, BAD], ABSTAIN
        ).astype(np.int8)
        return pa.array([row.tobytes() for row in votes], pa.binary())

    def features(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's text index, bucket and value, sorted by text. Bucket 0 is reserved for the intercept.

        Features are unigrams, word-shape bigrams and bigram repetition counts. Each value is the square root of the
        feature's relative frequency, so vectors have roughly the same norm regardless of text length.
        """
        words = self._words
        shapes = sum(
            mask.astype(np.int64) << bit
            for bit, mask in enumerate(self._traits.values(), 1)
        )
        shapes = shapes[words.codes] | self._is_echo
        log_counts = np.repeat(
            np.log2(self._pair_counts).astype(np.int64), self._pair_counts
        )
        feature_groups = [
            words.hashes(),
            splitmix64_hash(words.previous(shapes, 0) << 8 | shapes),
            splitmix64_hash(~log_counts),
        ]
        buckets = (
            np.concatenate(
                [(hashes >> 32) * (n_buckets - 1) >> 32 for hashes in feature_groups]
            ).astype(np.int64)
            + 1
        )
        doc_indices, buckets, counts = _tally(
            np.tile(words.owners, len(feature_groups)), buckets
        )
        return (
            doc_indices,
            buckets,
            np.sqrt(
                counts
                / (len(feature_groups) * (words.lengths + _PADDING_WORDS))[doc_indices]
            ),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        doc_indices, buckets, values = self.features(len(weights))
        margins = weights[0] + np.bincount(
            doc_indices, weights[buckets] * values, len(self._words.lengths)
        )
        return np.where(self._words.lengths > 0, _logistic(margins), 0.0)


def _compute_votes(
    labellers: Mapping, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        yield pa.record_batch({"votes": _TextStats(block["text"]).votes(labellers)})


def _extract_features(
    labellers: Mapping, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        stats = _TextStats(block["text"])
        doc_indices, buckets, values = stats.features(n_buckets)
        offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "votes": stats.votes(labellers),
                "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
            }
        )


def _fit_scorer(examples: pa.Table, labels: np.ndarray, n_buckets: int) -> np.ndarray:
    """Minimise the L2-regularised mean log loss with the Newton conjugate gradient (Newton-CG) method."""
    blocks = examples.to_batches(max_chunksize=1000)
    end_offsets = np.cumsum([len(block) for block in blocks])

    def iter_feature_blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for block, end in zip(blocks, end_offsets):
            doc_indices = np.repeat(
                np.arange(end - len(block), end), block["buckets"].value_lengths()
            )
            yield doc_indices, block["buckets"].flatten().to_numpy(), block[
                "values"
            ].flatten().to_numpy()

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        margins = np.full(len(labels), weights[0])
        for doc_indices, buckets, values in iter_feature_blocks():
            margins += np.bincount(
                doc_indices, weights.take(buckets) * values, len(labels)
            )
        return margins

    def average_features(row_weights: np.ndarray) -> np.ndarray:
        sums = np.append(row_weights.sum(), np.zeros(n_buckets - 1))
        for doc_indices, buckets, values in iter_feature_blocks():
            sums += np.bincount(buckets, row_weights[doc_indices] * values, n_buckets)
        return sums / max(1, len(labels))

    def compute_loss(weights: np.ndarray) -> float:
        margins = compute_margins(weights)
        return (np.logaddexp(0, margins) - labels * margins).sum() / max(
            1, len(labels)
        ) + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(n_buckets)
    while True:
        scores = _logistic(compute_margins(weights))
        residual = direction = average_features(labels - scores) - _L2_PENALTY * weights
        gradient_norm = np.linalg.norm(residual)
        step = np.zeros(n_buckets)
        if gradient_norm < _TOLERANCE:
            return weights
        while (residual_norm_sq := residual @ residual) > (0.3 * gradient_norm) ** 2:
            hessian_product = (
                average_features(scores * (1 - scores) * compute_margins(direction))
                + _L2_PENALTY * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step


def _estimate_accuracies(
    votes: np.ndarray,
    n_documents: np.ndarray,
    correct_vote: int,
    prior: tuple[int, int],
) -> np.ndarray:
    return (n_documents @ (votes == correct_vote) + prior[0]) / (
        n_documents @ (votes != ABSTAIN) + sum(prior)
    )


def _vote_matrix(votes: pa.ChunkedArray, n_labellers: int) -> np.ndarray:
    return np.frombuffer(b"".join(votes.to_pylist()), np.int8).reshape(-1, n_labellers)


def _tally(
    doc_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (document index, value) pairs and their counts. Values must be below 2 ** 40."""
    pairs, counts = np.unique(doc_indices << 40 | values, return_counts=True)
    return pairs >> 40, pairs & (1 << 40) - 1, counts


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
