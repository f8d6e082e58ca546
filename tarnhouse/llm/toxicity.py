"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are the match rates of two lexicons, the proximity of their words to second-person pronouns, and the rates
of all-caps words, emphatic punctuation and obfuscated spellings. One lexicon is a fixed list. The other is learned from
the labels so that it covers the corpus's languages: it holds the words and stems that occur mostly in toxic documents.

Training features always use the out-of-fold lexicon to prevent target leakage. Otherwise a document's own rare words
would reveal its label, and the trees would overfit to the lexicon features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.documents import select_id_and_text
from tarnhouse.llm.words import Words, to_numpy_mask, iter_blocks
from tarnhouse.llm.workspace import Workspace, literal_table

# Common English insults, and second-person pronouns in English, German, French and Spanish.
INSULTS = (
    "bastard",
    "clown",
    "coward",
    "creep",
    "disgusting",
    "dumb",
    "fool",
    "freak",
    "garbage",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "liar",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "ugly",
    "useless",
    "vermin",
    "worthless",
)
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "eres",
)

# Characters that replace letters in obfuscated spellings.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_STEM_LETTERS = 5
_NEARBY_WORDS = 5
# A term's weight is the lower confidence bound of its toxic rate, scaled from the base rate (0) to always toxic (1).
_WEIGHT_TIERS = (0.15, 0.35, 0.6)
_TREE_PARAMS = {"maxDepth": 3, "minInstancesPerNode": 3, "maxBins": 64}
_N_FOLDS = 4
_CALIBRATION_FOLD, _ALL_FOLDS = 0, _N_FOLDS


@dataclass(frozen=True)
class Lexicon:
    """Words and hyphen-suffixed stems. Row f of ``weights`` holds out fold f; the last row uses all folds."""

    terms: pa.Array
    weights: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return the per-fold weights of the given terms, with 0 for out-of-vocabulary terms."""
        indices = (
            pc.index_in(terms, self.terms.cast(terms.type))
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return np.pad(self.weights, [(0, 0), (0, 1)])[:, indices]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If training lacked either class, it has no trees and scores every text at ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_labels: int = 40_000,
        max_terms: int = 100_000,
        n_trees: int = 20,
    ) -> ToxicityModel:
        """Train on the texts of at most ``max_training_labels`` labelled ids, sampled by hash.

        ``labels`` has ``doc_id`` and ``toxic``. Rows with a null in either are ignored, and an id is toxic if any of
        its rows is labelled toxic. The learned lexicon keeps the top ``max_terms`` terms by weight.
        """
        sampled_labels = (
            labels.select(
                "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
            )
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_training_labels)
        )
        with Workspace(documents.sparkSession, "toxicity") as workspace:
            texts = select_id_and_text(documents).join(
                workspace.store_for_join(sampled_labels), "doc_id"
            )
            texts, metrics = workspace.store_measured(
                texts.select(
                    "text", "label", F.pmod(F.hash("text"), _N_FOLDS).alias("fold")
                ),
                base_rate=F.avg("label"),
                rate_for_trees=F.avg(
                    F.when(F.col("fold") != _CALIBRATION_FOLD, F.col("label"))
                ),
            )
            if metrics["rate_for_trees"] in (None, 0, 1):
                return cls(metrics["base_rate"] or 0.0)

            lexicon = _learn_lexicon(texts, metrics["base_rate"], max_terms)
            features_df = texts.mapInArrow(
                partial(_extract_features, lexicon),
                "label INT, fold INT, features ARRAY<DOUBLE>",
            )
            examples = workspace.store(features_df.hint("rebalance"))
            examples = examples.withColumn("features", array_to_vector("features"))
            classifier = GBTClassifier(
                maxIter=n_trees, stepSize=0.3, **_TREE_PARAMS, seed=0
            )
            gbt_model = classifier.fit(
                examples.filter(F.col("fold") != _CALIBRATION_FOLD)
            )

            holdout_df = _with_tree_score(
                gbt_model, examples.filter(F.col("fold") == _CALIBRATION_FOLD)
            )
            return cls(
                metrics["base_rate"], lexicon, gbt_model, fit_calibration(holdout_df)
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every input row, including duplicates and null ids.

        The score depends only on the text, and null text is treated as empty. Calibration produces a step function, so
        the raw GBT score is blended in at 0.1% to break ties within a step. Empty input returns no rows.
        """
        texts = select_id_and_text(documents, F.lit(_ALL_FOLDS).alias("fold"))
        if self.trees is None:
            return texts.select("doc_id", F.lit(float(self.base_rate)).alias("score"))
        features_df = texts.mapInArrow(
            partial(_extract_features, self.lexicon),
            "doc_id LONG, fold INT, features ARRAY<DOUBLE>",
        )
        scored_df = _with_tree_score(
            self.trees, features_df.withColumn("features", array_to_vector("features"))
        )
        return self.calibration.transform(scored_df).selectExpr(
            "doc_id", "0.999D * calibrated + 0.001D * raw AS score"
        )


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from the ``raw`` score to the ``calibrated`` probability that ``label`` is 1.

    The trees give most texts one of a few scores, and the fit sorts by score, so equal scores are aggregated into one
    weighted point. A synthetic example at each endpoint defines the curve from 0 to 1, even where there is no data.
    """
    endpoints = literal_table(
        scored_df.sparkSession,
        [dict(raw=0, label=0), dict(raw=1, label=1)],
        "raw DOUBLE, label INT",
    )
    examples = scored_df.select("raw", "label").union(endpoints)
    points = examples.groupBy("raw").agg(
        F.avg("label").alias("label"), F.count("*").alias("n_examples")
    )
    return IsotonicRegression(
        featuresCol="raw", weightCol="n_examples", predictionCol="calibrated"
    ).fit(points)


def _with_tree_score(
    gbt_model: GBTClassificationModel, examples: DataFrame
) -> DataFrame:
    return gbt_model.transform(examples).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _learn_lexicon(texts: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    def compute_weight(holdout_fold: int) -> Column:
        """Weight a term by the Wilson score lower bound (z = 2) of the toxic rate among documents containing it."""
        n, n_toxic = (
            F.sum(F.when(F.col("fold") != holdout_fold, F.col(name)))
            for name in ("n_documents", "n_toxic")
        )
        lower_bound = (n_toxic + 2 - 2 * F.sqrt(n_toxic * (n - n_toxic) / n + 1)) / (
            n + 4
        )
        return F.greatest((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0))

    terms = (
        texts.mapInArrow(
            _count_terms, "term STRING, fold LONG, n_documents LONG, n_toxic LONG"
        )
        .groupBy("term")
        .agg(F.array(*map(compute_weight, range(_N_FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") >= _WEIGHT_TIERS[0])
        .orderBy(F.col("weights")[_ALL_FOLDS].desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = pc.list_flatten(terms["weights"]).to_numpy().reshape(-1, _N_FOLDS + 1).T
    return Lexicon(
        terms["term"].combine_chunks(),
        np.where(weights >= _WEIGHT_TIERS[0], weights, 0).astype(np.float32),
    )


def _normalize_terms(tokens: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return each token's normalized word, its stem, and whether the token was obfuscated."""
    words = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?'\"()[]*#%&-")).cast(pa.string())
    is_obfuscated = pc.match_substring_regex(
        words, r"^[013457$@]\pL{3,}$|^\pL+([013457!$@*]+\pL+)+$"
    )
    deobfuscated = words.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    words = pc.ascii_trim(pc.replace_with_mask(words, is_obfuscated, deobfuscated), "$")
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), "", "-"
    )
    return words, stems, to_numpy_mask(is_obfuscated)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's total and toxic document frequencies by term and fold."""
    for block in iter_blocks(batches):
        words = Words.of(block["text"])
        folds = block["fold"].to_numpy()
        labels = block["label"].to_numpy()
        for terms in map(pc.dictionary_encode, _normalize_terms(words.distinct)[:2]):
            term_doc_keys = (
                terms.indices.to_numpy().astype(np.int64)[words.codes] * len(block)
                + words.owners
            )
            term_ids, doc_indices = np.divmod(
                np.unique_counts(term_doc_keys).values, len(block)
            )
            bin_ids = term_ids * _N_FOLDS + folds[doc_indices]
            n_documents = np.bincount(bin_ids)
            n_toxic = np.bincount(bin_ids, labels[doc_indices]).astype(np.int64)
            bin_ids = np.flatnonzero(n_documents)
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(bin_ids // _N_FOLDS),
                    "fold": bin_ids % _N_FOLDS,
                    "n_documents": n_documents[bin_ids],
                    "n_toxic": n_toxic[bin_ids],
                }
            )


def _extract_features(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        features = np.column_stack(
            list(
                dense_features(
                    block["text"], lexicon, block["fold"].to_numpy()
                ).values()
            )
        )
        yield block.drop_columns("text").append_column(
            "features", pa.array(list(features), pa.list_(pa.float64()))
        )


def dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text feature values by feature name. ``folds`` selects each text's row of lexicon weights."""
    words = Words.of(texts)
    normalized, stems, is_obfuscated = _normalize_terms(words.distinct)
    n_words = np.maximum(words.lengths, 1)

    def find_positions(vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocab_mask[words.codes])

    def rate(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(words.owners[positions], weights, len(texts)) / n_words

    insult_positions = toxic_positions = find_positions(
        to_numpy_mask(pc.is_in(normalized, pa.array(INSULTS)))
    )
    features = {"log_length": np.log(n_words), "insults": rate(insult_positions)}
    for term_type, terms in (("words", normalized), ("stems", stems)):
        fold_weights = lexicon.look_up(terms)
        matches = find_positions(fold_weights.any(axis=0))
        weights = fold_weights[folds[words.owners[matches]], words.codes[matches]]
        features |= {
            f"{term_type}_from_{tier}": rate(matches[weights >= tier])
            for tier in _WEIGHT_TIERS
        }
        features |= {
            f"{term_type}_weighted": rate(matches, weights**2),
            f"{term_type}_heaviest": np.zeros(len(texts)),
        }
        np.maximum.at(features[f"{term_type}_heaviest"], words.owners[matches], weights)
        toxic_positions = np.union1d(
            toxic_positions, matches[weights >= _WEIGHT_TIERS[-1]]
        )

    pronoun_positions = find_positions(
        to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    )
    # Offset each text's positions so that the proximity window never crosses a text boundary.
    toxic_offsets, pronoun_offsets = (
        positions + _NEARBY_WORDS * words.owners[positions]
        for positions in (toxic_positions, pronoun_positions)
    )
    is_near_pronoun = np.searchsorted(
        pronoun_offsets, toxic_offsets - _NEARBY_WORDS
    ) < np.searchsorted(pronoun_offsets, toxic_offsets + _NEARBY_WORDS, "right")
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.distinct), pc.greater(pc.utf8_length(normalized), 1)
    )
    return features | {
        "second_person": rate(pronoun_positions),
        "hostile_near_second_person": rate(toxic_positions[is_near_pronoun]),
        "capitals": rate(find_positions(to_numpy_mask(is_all_caps))),
        "emphatic_punctuation": rate(
            find_positions(
                to_numpy_mask(pc.match_substring_regex(words.distinct, r"!$|[!?]{2}"))
            )
        ),
        "disguised": rate(find_positions(is_obfuscated)),
    }
