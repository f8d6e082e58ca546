"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 1.4 contributes one guaranteed copy of every document. The remaining 0.4 of its words
is sampled without replacement: each document gets an inclusion probability, documents are ranked by the ratio of random
odds to inclusion odds, and those with the lowest ratios are selected. The sample size is fixed in words, so the result
is within half a document of the target. Ranking uses a range-partitioned sort of narrow rows, so a large source is
spread across many tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.documents import select_id_and_text, replicate_rows, row_key
from tarnhouse.llm.ordering import with_row_index, with_exclusive_prefix_sums
from tarnhouse.llm.workspace import Workspace

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_STEPS = 1 << 52


def round_robin_weights(*weights: float) -> Callable[[Column, Column], Column]:
    """Return a function that assigns ``weights`` round-robin to sources in name order."""
    return lambda name, rank: F.get(
        F.lit([float(weight) for weight in weights]), (rank % len(weights)).cast("int")
    )


def binary_digits(size: Column) -> Column:
    """Return the bit length of ``size``. This mildly favors long documents: 1,000 words get twice the weight of 30."""
    return F.length(F.bin(size))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``source_weight`` maps a source's name and its rank by name (0-based, nulls last) to its weight. A total of
    ``budget`` times the corpus word count is allocated to sources by weight. Each source is capped at ``max_copies``
    copies, and any shortfall is redistributed to the others. ``preference`` maps a document's size to a positive
    sampling weight. The document's inclusion probability is proportional to that weight, capped at 1.
    """

    source_weight: Callable[[Column, Column], Column]
    budget: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column], Column] = binary_digits
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document in the mix. Sizes are word counts, split on ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``source``, ``row_key``, ``size``, the ``source_size`` and ``target``
    of its source, its ``inclusion`` probability in the sample, and ``copies``.

    A null source is treated as a separate source. Null or empty text has size 0 and gets only the guaranteed copies.
    Random draws depend only on the seed, id, source and text, so reruns are deterministic. Duplicate rows tie and may
    fall on either side of the sample cutoff. A source with a zero or null weight contributes nothing, and the others
    share the whole budget. A negative or non-finite weight raises ``ValueError``. Empty input returns no rows.
    """
    sizes = select_id_and_text(documents, "source").select(
        "doc_id",
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        row_key("source").alias("row_key"),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Workspace(documents.sparkSession, "mix") as workspace:
        rows = workspace.store(
            sizes.withColumn(
                "preference", config.preference(F.col("size")).cast("double")
            )
        )
        rows = workspace.store(
            rows.join(
                workspace.store_for_join(
                    _compute_source_targets(workspace, rows, config)
                ),
                "source",
            )
        )

        capacities = rows.selectExpr(
            "source",
            "row",
            "size AS cap",
            "size * preference AS weight",
            "source_size - sample_size AS spare",
        )
        levels = workspace.store_for_join(
            _compute_water_fill_levels(workspace, capacities, ["source"], "row")
        )
        inclusion = F.when(
            F.col("size") > 0, F.least(F.col("level") * F.col("preference"), F.lit(1.0))
        ).otherwise(0.0)
        scored = rows.join(levels, "source", "left").withColumn("inclusion", inclusion)
        scored = workspace.store(
            scored.withColumn("odds_ratio", _odds_ratio(config.seed))
        )

        sort_keys = [F.asc_nulls_last("odds_ratio"), "row_key", "row"]
        ranked = with_exclusive_prefix_sums(
            workspace, scored, ["source"], sort_keys, words_before=F.col("size")
        )
        is_sampled = F.expr("inclusion > 0 AND words_before + size / 2 < sample_size")
        return workspace.result(
            ranked.select(
                "doc_id",
                F.col("source.name").alias("source"),
                *("row_key", "size", "source_size", "target", "inclusion"),
                (F.col("certain_copies") + is_sampled.cast("int")).alias("copies"),
            )
        )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document by its ``plan_mix`` copy count, preserving all columns."""
    copy_counts = plan_mix(documents, config).selectExpr("row_key AS key", "copies")
    return replicate_rows(documents, row_key("source"), copy_counts)


def _compute_source_targets(
    workspace: Workspace, rows: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``certain_copies`` and a residual ``sample_size``."""
    sizes = workspace.store(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources, metrics = workspace.store_measured(
        with_row_index(
            workspace, sizes, [], [F.asc_nulls_last("source.name")], "rank"
        ).withColumns(
            {
                "weight": F.zeroifnull(
                    config.source_weight(F.col("source.name"), F.col("rank"))
                ).cast("double"),
                "cap": F.col("source_size") * config.max_copies,
            }
        ),
        n_words=F.zeroifnull(F.sum("source_size")),
        supply=F.zeroifnull(F.sum(F.when(F.col("weight") > 0, F.col("cap")))),
        n_invalid=F.count_if(~F.col("weight").between(0, sys.float_info.max)),
    )
    if metrics["n_invalid"]:
        raise ValueError(
            f"{metrics['n_invalid']} sources have a weight that is negative or not finite"
        )
    spare_capacity = F.lit(
        float(metrics["supply"] - config.budget * metrics["n_words"])
    )
    level = (
        _compute_water_fill_levels(
            workspace, sources.withColumn("spare", spare_capacity), [], "rank"
        )
        .first()
        .level
        or 0.0
    )
    return (
        sources.select(
            "source",
            "source_size",
            F.least(F.col("weight") * level, "cap").alias("target"),
        )
        .withColumn(
            "certain_copies",
            F.zeroifnull(F.floor(F.try_divide("target", "source_size"))),
        )
        .withColumn("sample_size", F.expr("target - certain_copies * source_size"))
    )


def _compute_water_fill_levels(
    workspace: Workspace,
    capacities: DataFrame,
    group_cols: Sequence[str],
    tie_breaker: str,
) -> DataFrame:
    """Find the ``level`` per group at which allocating ``least(level * weight, cap)`` leaves ``spare`` capacity unused.

    When sorted by ``cap / weight`` descending, the rows below their caps form a prefix. Assigning all spare capacity to
    any prefix gives a lower bound on the level, and the correct prefix gives the exact value, so the level is the
    maximum over all prefixes. If ``spare`` is negative, every row reaches its cap.
    """
    capacities = capacities.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    sort_keys = [F.desc("full_at"), tie_breaker]
    prefix_sums = with_exclusive_prefix_sums(
        workspace,
        capacities,
        group_cols,
        sort_keys,
        caps=F.col("cap"),
        weights=F.col("weight"),
    )
    return prefix_sums.groupBy(*group_cols).agg(
        F.expr("max((caps + cap - spare) / (weights + weight)) AS level")
    )


def _odds_ratio(seed: int) -> Column:
    """Return the ratio of random odds to inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    uniform = (
        F.pmod(F.xxhash64("row_key", F.lit(seed)), _RANDOM_STEPS) + 0.5
    ) / _RANDOM_STEPS
    return F.try_divide(
        uniform * (1 - F.col("inclusion")), (1 - uniform) * F.col("inclusion")
    )
