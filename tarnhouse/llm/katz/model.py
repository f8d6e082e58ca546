"""Train a Katz backoff model and score documents by shuffling between document blocks and n-gram shards.

No n-grams are pruned. A model's folder contains its ``vocabulary``, a small ``summary.json``, and tables partitioned by
``order`` and ``kind``, whose rows are the chunks of each shard:

* ``counts`` holds the ids and count of each n-gram.
* ``contexts`` holds the ids, total and backoff weight of each context, copied to every shard with one of its n-grams.
* ``spread_contexts`` holds an extra copy of the contexts that end in a hot (salted) word, sharded by the full context.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.katz import corpus
from tarnhouse.llm.katz.chunks import (
    CHUNK_SCHEMA,
    EMPTY_CHUNKS,
    partition_by_shard,
    distinct,
    concat_chunks,
    look_up,
    pack_columns,
    stable_argsort,
    sum_by,
    take,
)
from tarnhouse.llm.katz.corpus import TokenBlock
from tarnhouse.llm.katz.estimates import (
    MAX_DISCOUNTED,
    Shard,
    ModelSummary,
    backoff_weights,
    get_context,
    good_turing_discounts,
)
from tarnhouse.llm.words import splitmix64_hash
from tarnhouse.llm.workspace import Workspace
from tarnhouse.storage.filesystem import Folder

SHARD_TOKENS = 750_000

_MODEL_TABLE_SCHEMA = f"{CHUNK_SCHEMA}, order LONG, kind STRING"
# Scoring a shard outputs chunks of contexts that still need a backoff weight, tagged by order, and chunks of scores.
_ANSWERS = f"{CHUNK_SCHEMA}, order LONG"
_SCORED = 0
_BASELINE_PSEUDO_COUNT = 0.1
_SMALL_COUNTS = range(MAX_DISCOUNTED + 2)
# Shards are scored in this many passes. Each pass frees its shuffle files before the next one starts.
_N_SCORING_PASSES = 3
_TEXTS_PER_CHUNK = 4096


@dataclass(frozen=True)
class KatzModel:
    """A persisted model. Tokens are ASCII-lowercased words split on ASCII whitespace, plus an end-of-document token."""

    folder: str
    summary: ModelSummary

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str,
        order: int = 3,
        shard_tokens: int = SHARD_TOKENS,
    ) -> KatzModel:
        """Train on all documents and save to a new folder. A task holds n-grams for about ``shard_tokens`` tokens."""
        with Workspace(documents.sparkSession, "katz") as workspace:
            return _train(
                workspace, documents, F.lit(True), folder, order, shard_tokens
            )[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        return cls(
            folder,
            ModelSummary(
                **json.loads(spark.read.text(f"{folder}/summary.json").first().value)
            ),
        )

    def score(
        self, documents: DataFrame, shard_tokens: int = SHARD_TOKENS
    ) -> DataFrame:
        """Score every token of every document.

        Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``n_tokens``,
        ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the document's log10 probability) and
        ``base_score`` (a unigram baseline with add-0.1 smoothing). A null or empty text contains only the end token. A
        model trained on no data scores 0, and an empty input returns no rows.
        """
        with Workspace(documents.sparkSession, "katz") as workspace:
            blocks = workspace.store(corpus.tokenize_documents(documents, F.lit(False)))
            vocabulary = workspace.spark.read.parquet(f"{self.folder}/vocabulary")
            return _score(
                workspace,
                self,
                workspace.store(corpus.encode(blocks, vocabulary)),
                shard_tokens,
            )

    def tables(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(_MODEL_TABLE_SCHEMA)
        return reader.parquet(f"{self.folder}/counts").unionByName(
            reader.parquet(f"{self.folder}/weights")
        )


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the ``is_training`` rows and score all documents, as in ``KatzModel.score``. Reads the input once."""
    with Workspace(documents.sparkSession, "katz") as workspace:
        model, blocks = _train(
            workspace, documents, is_training, workspace.new_path(), order, shard_tokens
        )
        return _score(workspace, model, blocks, shard_tokens)


def _train(
    workspace: Workspace,
    documents: DataFrame,
    is_training: Column,
    folder: str,
    order: int,
    shard_tokens: int,
) -> tuple[KatzModel, DataFrame]:
    """Train a model and return it with the encoded blocks of all documents."""
    if order < 2:
        raise ValueError("a backoff model has an order of at least 2")
    with Workspace(workspace.spark, "katz-words") as vocab_workspace:
        blocks = vocab_workspace.store(
            corpus.tokenize_documents(documents, is_training)
        )
        vocabulary = workspace.store(
            corpus.build_vocabulary(vocab_workspace, blocks), f"{folder}/vocabulary"
        )
        blocks = workspace.store(corpus.encode(blocks, vocabulary))

    n_words = dict(
        sorted(vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    )
    n_tokens = sum(count * n for count, n in n_words.items())
    n_shards = max(
        math.ceil(n_tokens / shard_tokens),
        int(workspace.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    unigram_discounts = good_turing_discounts(
        [n_words.get(count, 0) for count in _SMALL_COUNTS]
    )
    summary = ModelSummary(
        order, n_shards, list(n_words), list(n_words.values()), [unigram_discounts]
    )

    model = KatzModel(
        folder, _write_counts(workspace, summary, blocks, f"{folder}/counts")
    )
    Folder(workspace.spark, folder).create("weights")
    for level in range(2, order + 1):
        workspace.store(
            _compute_context_weights(workspace.spark, model, level),
            f"{folder}/weights/order={level}",
            partition_by=["kind"],
        )
    Folder(workspace.spark, folder).write_text(
        "summary.json", json.dumps(asdict(model.summary))
    )
    return model, blocks


def _write_counts(
    workspace: Workspace, summary: ModelSummary, blocks: DataFrame, path: str
) -> ModelSummary:
    """Write the n-gram counts of all orders and return the summary with their discounts added.

    Counts are pre-aggregated per block, merged in shards keyed by the full n-gram, and only then repartitioned by their
    last two words. This limits skew: however frequent those words are, their shard receives each distinct n-gram once.
    """

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in TokenBlock.each_of(batches):
            ngrams = take(
                block.ngrams(summary.order), np.repeat(block.trains, block.lengths)
            )
            ngram_counts = sum_by(ngrams, np.ones_like(ngrams[0]))
            yield from partition_by_shard(
                ngram_counts, summary.shard_of(*ngram_counts[:-1])
            ).to_batches()

    def merge_counts(chunks: pa.Table) -> pa.Table:
        *ngrams, counts = concat_chunks(chunks["chunk"])
        ngram_counts = sum_by(ngrams, counts)
        return partition_by_shard(ngram_counts, summary.shard_of(*ngram_counts[:2]))

    def roll_up_counts(chunks: pa.Table) -> pa.Table:
        ngram_counts, rows = concat_chunks(chunks["chunk"]), []
        for order in range(summary.order, 1, -1):
            if order < summary.order:
                ngram_counts = sum_by(ngram_counts[:order], ngram_counts[-1])
            counts_of_counts = [
                int((ngram_counts[-1] == count).sum()) for count in _SMALL_COUNTS
            ]
            rows.append(
                dict(
                    shard=chunks["shard"][0].as_py(),
                    chunk=pack_columns(ngram_counts),
                    order=order,
                    n=counts_of_counts,
                )
            )
        return pa.Table.from_pylist(rows)

    merged = (
        blocks.mapInArrow(count_block_ngrams, CHUNK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, CHUNK_SCHEMA)
    )
    counts = merged.groupBy("shard").applyInArrow(
        roll_up_counts, f"{CHUNK_SCHEMA}, order LONG, n ARRAY<LONG>"
    )
    stored = workspace.store(
        counts.withColumn("kind", F.lit("counts")), path, partition_by=["order", "kind"]
    )
    counts_of_counts = dict(
        stored.groupBy("order")
        .agg(F.array(*(F.sum(stored.n[n]) for n in _SMALL_COUNTS)))
        .collect()
    )
    zero_counts = [0] * len(_SMALL_COUNTS)
    discounts = [
        good_turing_discounts(counts_of_counts.get(order, zero_counts))
        for order in range(2, summary.order + 1)
    ]
    return replace(summary, losses=summary.losses + discounts)


def _compute_context_weights(
    spark: SparkSession, model: KatzModel, order: int
) -> DataFrame:
    """Compute context totals and backoff weights for one order. The next lower order must already be complete.

    A context's n-grams may span many shards, so their partial sums are merged in one shard and the result is sent back.
    """
    summary = model.summary

    def compute_partial_sums(tables: pa.Table) -> pa.Table:
        shard = Shard(summary, tables)
        *ngrams, counts = shard.table("counts", order)
        lower_order_probs, _ = shard.probability(ngrams, order - 1)
        sums = sum_by(
            get_context(ngrams), counts, summary.loss(order, counts), lower_order_probs
        )
        source_shards = np.full(len(sums[0]), tables["shard"][0].as_py())
        return partition_by_shard(
            [*sums, source_shards], summary.shard_of(*sums[: order - 1])
        )

    def compute_weights(chunks: pa.Table) -> pa.Table:
        *context_keys, counts, discounts, lower_order_mass, source_shards = (
            concat_chunks(chunks["chunk"])
        )
        contexts, group_ids = distinct(context_keys)
        totals, weights = backoff_weights(
            *(
                np.bincount(group_ids, column)
                for column in (counts, discounts, lower_order_mass)
            )
        )
        context_weights = [*contexts, totals.astype(np.int64), weights]
        hot_contexts = take(context_weights, contexts[0] < len(summary.spreads()))
        hot_chunks = partition_by_shard(
            hot_contexts, np.full(len(hot_contexts[0]), chunks["shard"][0].as_py())
        )
        context_chunks = partition_by_shard(
            take(context_weights, group_ids), source_shards
        )
        return pa.concat_tables(
            [
                _with_constant_column(context_chunks, "kind", "contexts"),
                _with_constant_column(hot_chunks, "kind", "spread_contexts"),
            ]
        )

    tables = (
        model.tables(spark)
        .filter(F.col("order").isin(order - 1, order))
        .filter("kind != 'spread_contexts'")
    )
    partial_sums = tables.groupBy("shard").applyInArrow(
        compute_partial_sums, CHUNK_SCHEMA
    )
    return partial_sums.groupBy("shard").applyInArrow(
        compute_weights, f"{CHUNK_SCHEMA}, kind STRING"
    )


def _score(
    workspace: Workspace, model: KatzModel, blocks: DataFrame, shard_tokens: int
) -> DataFrame:
    """Shuffle each token and its context to its shard, score it there, and sum the scores per document.

    A skewed shard is split into several sub-partitions (``lane``), each with a copy of the shard. When a token backs
    off from a context that may exist only in other shards, the backoff weight is looked up in an additional shuffle.
    """
    summary = model.summary
    tables = model.tables(workspace.spark)
    shard_loads = blocks.mapInArrow(
        partial(_count_tokens_per_shard, summary), "shard LONG, n_tokens LONG"
    ).groupBy("shard")
    lane_counts = workspace.store_for_join(
        shard_loads.agg(
            F.ceil(F.sum("n_tokens") / (1.5 * shard_tokens)).alias("n_lanes")
        )
    )

    def run_scoring_pass(turn: int) -> DataFrame:
        requests = blocks.mapInArrow(
            partial(_build_shard_requests, summary, turn), CHUNK_SCHEMA
        ).join(lane_counts, "shard")
        pass_tables = tables.filter(
            f"kind != 'spread_contexts' AND shard % {_N_SCORING_PASSES} = {turn}"
        ).join(lane_counts, "shard")
        salted_requests = requests.selectExpr(
            "shard", "pmod(hash(chunk), n_lanes) AS lane", "chunk"
        )
        replicas = pass_tables.selectExpr(
            "shard",
            "explode(sequence(0, n_lanes - 1)) AS lane",
            "chunk",
            "kind",
            "order",
        )
        cogrouped = salted_requests.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return workspace.store(
            cogrouped.applyInArrow(
                lambda chunks, shard_tables: _score_shard_requests(
                    summary, chunks, shard_tables
                ),
                _ANSWERS,
            )
        )

    shard_results = reduce(
        DataFrame.union, map(run_scoring_pass, range(_N_SCORING_PASSES))
    )
    backoff_scores = (
        shard_results.filter(F.col("order") != _SCORED)
        .groupBy("shard", "order")
        .cogroup(tables.filter("kind = 'spread_contexts'").groupBy("shard", "order"))
        .applyInArrow(
            lambda chunks, hot_contexts: _score_backoff_weights(
                summary, chunks, hot_contexts
            ),
            CHUNK_SCHEMA,
        )
    )
    partial_scores = (
        shard_results.filter(F.col("order") == _SCORED)
        .drop("order")
        .union(backoff_scores)
    )
    scores = partial_scores.groupBy("shard").applyInArrow(
        _sum_scores, "row LONG, score DOUBLE"
    )
    baselines = blocks.mapInArrow(
        partial(_compute_baseline_scores, summary),
        "row LONG, doc_id LONG, n_tokens LONG, n_known LONG, base_score DOUBLE",
    )
    train_tokens = F.lit(summary.n_tokens).cast("long").alias("train_tokens")
    return workspace.result(
        baselines.join(scores, "row").select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )
    )


def _count_tokens_per_shard(
    summary: ModelSummary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in TokenBlock.each_of(batches):
        yield pa.record_batch(
            list(np.unique_counts(summary.shard_of(*block.ngrams(2)))),
            ["shard", "n_tokens"],
        )


def _build_shard_requests(
    summary: ModelSummary, turn: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in TokenBlock.each_of(batches):
        ngrams = block.ngrams(summary.order)
        shards = summary.shard_of(*ngrams[:2])
        indices = np.flatnonzero(shards % _N_SCORING_PASSES == turn)
        indices = indices[stable_argsort(ngrams[0][indices])]
        yield from partition_by_shard(
            take([*ngrams, np.repeat(block.rows, block.lengths)], indices),
            shards[indices],
        ).to_batches()


def _score_shard_requests(
    summary: ModelSummary, chunks: pa.Table, tables: pa.Table
) -> pa.Table:
    if not len(chunks):
        return _with_constant_column(EMPTY_CHUNKS, "order", _SCORED)
    *ngrams, row_ids = concat_chunks(chunks["chunk"])
    probabilities, matched_orders = Shard(summary, tables).probability(
        ngrams, summary.order
    )
    results = [
        _with_constant_column(
            _scores_by_text(summary, row_ids, probabilities), "order", _SCORED
        )
    ]
    is_hot = ngrams[0] < len(summary.spreads())
    for order in range(2, summary.order + 1):
        unresolved = take(
            [*get_context(ngrams[:order]), row_ids],
            np.flatnonzero(is_hot & (matched_orders < order)),
        )
        results.append(
            _with_constant_column(
                partition_by_shard(unresolved, summary.shard_of(*unresolved[:-1])),
                "order",
                order,
            )
        )
    return pa.concat_tables(results)


def _score_backoff_weights(
    summary: ModelSummary, chunks: pa.Table, hot_contexts: pa.Table
) -> pa.Table:
    if not len(chunks):
        return EMPTY_CHUNKS
    *contexts, row_ids = concat_chunks(chunks["chunk"])
    _, weights = look_up(concat_chunks(hot_contexts["chunk"]), contexts, [0, 1.0])
    return _scores_by_text(summary, row_ids, weights)


def _scores_by_text(
    summary: ModelSummary, row_ids: np.ndarray, factors: np.ndarray
) -> pa.Table:
    """Compute a partial score per document. Consecutive documents go to the same shard so that they share a chunk."""
    row_ids, scores = sum_by([row_ids], np.log10(factors))
    return partition_by_shard(
        [row_ids, scores],
        (splitmix64_hash(row_ids // _TEXTS_PER_CHUNK) % summary.n_shards).astype(
            np.int64
        ),
    )


def _sum_scores(chunks: pa.Table) -> pa.Table:
    row_ids, scores = concat_chunks(chunks["chunk"])
    return pa.table(sum_by([row_ids], scores), ["row", "score"])


def _with_constant_column(table: pa.Table, name: str, value: str | int) -> pa.Table:
    return table.append_column(name, pa.repeat(value, len(table)))


def _compute_baseline_scores(
    summary: ModelSummary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = summary.n_tokens + _BASELINE_PSEUDO_COUNT * (sum(summary.n_words) + 1)
    for block in TokenBlock.each_of(batches):
        counts = summary.count_of(block.ids)
        starts = np.cumsum(block.lengths) - block.lengths
        yield pa.record_batch(
            {
                "row": block.rows,
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((counts + _BASELINE_PSEUDO_COUNT) / total), starts
                ),
            }
        )
