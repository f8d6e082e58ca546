"""Claim category prediction from the text of claim letters.

The model is naive Bayes, stored as a table of weights: training is an aggregation and prediction is a join. Most words
are uninformative, and on a small training set their noise would dominate the signal. Each word is therefore weighted
by a likelihood-ratio test (G-test) of whether its frequency differs between categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, materialize

WORD_WEIGHTS = "modeled.category_word_weights"

# Sentinel token added to every letter. Its counts give the category sizes, and it ensures that every claim is scored
# against every category.
_ALL_LETTERS_WORD_ID = -1


def claim_letters(claims: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``claim_ref, doc_text, filed_at, category`` for each non-empty document that references a known claim."""
    letters = texts.filter("doc_text <> ''").select("claim_ref", "doc_text")
    return letters.join(claims.select("claim_ref", "filed_at", "category"), "claim_ref")


def train_category_model(
    lakehouse: Lakehouse, letters: DataFrame, smoothing: float = 10.0
) -> DataFrame:
    """Train per-category word weights on the labeled letters and save them.

    ``smoothing`` is a pseudocount of letters per word, distributed across categories in proportion to their priors.
    """
    word_window = Window.partitionBy("word_id")
    count = F.col("count")
    prior = F.col("share")
    doc_frequency = F.sum(count).over(word_window)
    with WorkingFolder(lakehouse.spark, "word-counts") as scratch_dir:
        words = _explode_words(letters.filter("category IS NOT NULL"))
        word_counts = materialize(
            words.groupBy("word_id", "category").count(), scratch_dir.uri
        )
        # Expected G-statistic under the null hypothesis, plus a penalty that grows with the sample size.
        g_threshold = F.count("*").over(word_window) - 1 + F.log(doc_frequency)
        categories = word_counts.filter(
            F.col("word_id") == _ALL_LETTERS_WORD_ID
        ).select(
            "category",
            (count / doc_frequency).alias("share"),
            g_threshold.alias("chance_level"),
        )
        g_statistic = 2 * F.sum(count * F.log(count / F.col("expected"))).over(
            word_window
        )
        shrinkage_factor = 1 / (1 + F.exp((F.col("chance_level") - g_statistic) / 2))
        weights = (
            word_counts.join(categories, "category")
            .withColumn("expected", doc_frequency * prior)
            .select(
                "word_id",
                F.col("category").alias("suggestion"),
                F.log(prior).alias("log_prior"),
                (shrinkage_factor * F.log1p(count / (smoothing * prior))).alias(
                    "weight"
                ),
            )
        )
        return lakehouse.save(WORD_WEIGHTS, weights)


def predict_categories(weights: DataFrame, letters: DataFrame) -> DataFrame:
    """Return one row per claim with its ``predicted_category`` and existing ``category``, which is not used in scoring.

    Weights are summed across a claim's letters, which avoids concatenating their texts.
    """
    # Decimal sums are order-independent, so equal scores tie exactly and resolve to the first category in sort order.
    score = F.sum(F.col("weight").cast("decimal(12,8)")) + F.max("log_prior")
    top_prediction = F.min(
        F.when(F.isnotnull("suggestion"), F.struct(F.negative("score"), "suggestion"))
    )
    return (
        _explode_words(letters)
        .join(weights, "word_id", "left")
        .groupBy("claim_ref", "category", "suggestion")
        .agg(score.alias("score"))
        .groupBy("claim_ref", "category")
        .agg(top_prediction["suggestion"].alias("predicted_category"))
    )


def _explode_words(letters: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("doc_text"), F.lit(r"\p{L}+"), 0)
    )
    word_id = F.when(F.col("word") == "", _ALL_LETTERS_WORD_ID).otherwise(
        F.xxhash64("word")
    )
    exploded = letters.select(
        "claim_ref", "category", F.explode(F.array_append(words, "")).alias("word")
    )
    return exploded.select("claim_ref", "category", word_id.alias("word_id"))
