"""Predefined queries that run the corpus operators. Each takes a Spark session and a directory of tables.

``documents.parquet`` has ``doc_id``, ``text`` and ``source``, ``labels.parquet`` has ``doc_id`` and ``toxic``, and
``embeddings.parquet`` has ``vec_id`` and ``embedding``. ``queries_sql`` provides DuckDB reference queries for the parts
of the results that SQL can express, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.documents import is_held_out
from tarnhouse.llm.exact_duplicates import exact_duplicates
from tarnhouse.llm.katz import train_and_score
from tarnhouse.llm.licence_templates import NAME_TEMPLATES
from tarnhouse.llm.licences import scan_licences
from tarnhouse.llm.metric_tree import quantize_embedding, top_inner_products
from tarnhouse.llm.mixing import MixConfig, round_robin_weights, plan_mix
from tarnhouse.llm.near_duplicates import SimilarityConfig, near_duplicates
from tarnhouse.llm.packing import pack_documents
from tarnhouse.llm.quality import classify_quality
from tarnhouse.llm.sharding import shard_documents
from tarnhouse.llm.toxicity import ToxicityModel
from tarnhouse.sources.dataset import load

TRAINING_MIX = MixConfig(round_robin_weights(5, 2, 1), budget=1.5, max_copies=2)

_N_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus, and with a unigram baseline."""
    scores = train_and_score(load(spark, data_dir, "documents"), ~is_held_out(10))
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Two documents are linked if their three-word shingles have a Jaccard similarity of at least 85%.
    """
    groups = near_duplicates(
        load(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence name positions, the labels of all matched notices, and the best match score."""
    name_labels = [template.label for template in NAME_TEMPLATES]
    scanned = scan_licences(load(spark, data_dir, "documents"))
    return scanned.withColumn(
        "names", F.filter("matches", lambda match: match.label.isin(name_labels))
    ).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        _concat_distinct_labels("names.label").alias("base_labels"),
        _concat_distinct_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being clean prose, using a model trained on heuristic corpus labels."""
    return classify_quality(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by row count, co-locating identical texts."""
    size = (F.octet_length("text").cast("long") + _RECORD_OVERHEAD_BYTES).alias("size")
    sharded = shard_documents(
        load(spark, data_dir, "documents"),
        _N_SHARDS,
        size,
        F.crc32("text").alias("text_crc32"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return training_sequences(load(spark, data_dir, "documents")).drop("token_ids")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id to keep, comparing whitespace-normalised text."""
    return exact_duplicates(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained on 80% of the labels."""
    documents = load(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        documents, load(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out(5).alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by inner product after integer quantization."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 1.5x the corpus with at most two copies per document."""
    plan = plan_mix(load(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level BPE tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_documents(
        documents, tokenizer_file, capacity=2048, end_id=1, max_gap=64
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _concat_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")
