"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id, called a name.
Adjacent pairs of names are then named the same way, halving the names per text until one remains. Blocks and pairs are
compared by value, so two texts end with the same name at the same level only if they are equal. Row size is bounded by
the block size, regardless of text length. Only native Spark operators are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.documents import replicate_rows, text_or_empty
from tarnhouse.llm.workspace import Workspace

# Matches whitespace runs other than a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# A value frequent enough to cause skew will also be among the most frequent values in a small sample.
_SAMPLE_FRACTION = 1 / 32
_MAX_COMMON_VALUES = 4096


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def exact_duplicates(documents: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept``
    and ``text_sha256`` (the hash of the normalized text).

    Each group keeps exactly one row, the one with the smallest id, even if that row is duplicated. Null ids sort
    last, null text is treated as empty, and empty input produces no rows.
    """
    with Workspace(documents.sparkSession, "exact-duplicates") as workspace:
        sample = documents.sample(_SAMPLE_FRACTION, seed=0)
        blocks = _named(
            workspace,
            _split_into_blocks(documents, block_bytes),
            _split_into_blocks(sample, block_bytes),
        )
        names, metrics = workspace.store_measured(blocks, most=F.max("n_names"))
        levels = [names]
        for _ in range(((metrics["most"] or 1) - 1).bit_length()):
            pairs = workspace.store(
                _pair_adjacent_names(levels[-1].filter("n_names > 1"))
            )
            levels.append(
                workspace.store(
                    _named(workspace, pairs, pairs.sample(_SAMPLE_FRACTION, seed=0))
                )
            )

        content_ids = reduce(
            DataFrame.union,
            (
                names.filter("n_names = 1").select(
                    "text", F.struct(F.lit(level), "name").alias("identity"), "n_rows"
                )
                for level, names in enumerate(levels)
            ),
        )
        return workspace.result(
            _assign_duplicate_groups(
                workspace, levels[0].filter("place = 0").select("text"), content_ids
            )
        )


def drop_exact_duplicates(documents: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return the rows retained by ``exact_duplicates``, preserving all input columns."""
    decisions = exact_duplicates(documents, block_bytes).select(
        F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias("key"),
        F.col("kept").cast("int").alias("copies"),
    )
    return replicate_rows(
        documents, _text_key(normalize_whitespace(text_or_empty())), decisions
    )


def _text_key(normalized_text: Column) -> Column:
    """Build the key linking a block to its text. The digest only disambiguates different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``n_names`` blocks, with bytes in ``value`` and index in ``place``. Empty text has one."""
    n_blocks = F.greatest(
        F.ceil(F.octet_length("content") / block_bytes), F.lit(1)
    ).cast("int")
    indices = F.sequence(F.lit(0), n_blocks - 1)
    blocks = F.transform(
        indices,
        lambda index: F.substring(
            "content", index * block_bytes + 1, F.lit(block_bytes)
        ),
    )
    return (
        documents.select(
            "doc_id",
            normalize_whitespace(text_or_empty()).cast("binary").alias("content"),
        )
        .select(
            _text_key(F.col("content")).alias("text"),
            n_blocks.alias("n_names"),
            "content",
        )
        .select(
            "text",
            "n_names",
            F.lit(1).alias("n_rows"),
            F.posexplode(blocks).alias("place", "value"),
        )
    )


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Pair each even-indexed name with the next as a ``value``, merging duplicate rows and summing ``n_rows``."""
    is_left = F.col("place") % 2 == 0
    return names.groupBy("text", F.expr("place DIV 2").alias("place")).agg(
        F.expr("(max(n_names) + 1) DIV 2").alias("n_names"),
        F.sum(F.when(is_left, F.col("n_rows"))).alias("n_rows"),
        F.struct(
            F.max(F.when(is_left, F.col("name"))).alias("left"),
            F.max(F.when(~is_left, F.col("name"))).alias("right"),
        ).alias("value"),
    )


def _named(workspace: Workspace, values: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer ``name``, such that names match if and only if the values are equal.

    Values are sorted, and each is named by the position of its first occurrence. To avoid skew, the most frequent
    values in ``sample`` are assigned negative names up front and bypass the sort by value. The choice of these hot keys
    affects performance, but not which names are equal.
    """
    most_common = (
        sample.groupBy("value")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(_MAX_COMMON_VALUES)
    )
    hot_keys = workspace.store(
        most_common.select(
            "value", (-1 - F.monotonically_increasing_id()).alias("name")
        )
    )
    is_hot_key = F.isnotnull("name")
    partition_cols = ["value", "lane"]
    return (
        values.join(F.broadcast(hot_keys), "value", "left")
        .withColumns(
            {
                "value": F.when(~is_hot_key, F.col("value")),
                "lane": F.when(is_hot_key, F.hash("text", "place")),
            }
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn(
            "name",
            F.coalesce(
                "name", F.min("position").over(Window.partitionBy(*partition_cols))
            ),
        )
        .drop(*partition_cols, "position")
    )


def _assign_duplicate_groups(
    workspace: Workspace, text_keys: DataFrame, content_ids: DataFrame
) -> DataFrame:
    indexed_rows = workspace.store(
        text_keys.withColumn("row", F.monotonically_increasing_id())
    )
    texts = workspace.store(
        content_ids.unionByName(indexed_rows, allowMissingColumns=True)
        .groupBy("text")
        .agg(
            F.max("identity").alias("identity"),
            F.sum("n_rows").alias("n_rows"),
            F.min("row").alias("first_row"),
        )
    )
    precedence = F.struct(
        F.isnull("text.doc_id").alias("lacks_id"), "text.doc_id", "first_row"
    )
    groups = workspace.store(
        texts.groupBy("identity")
        .agg(F.min(precedence).alias("keeper"), F.sum("n_rows").alias("group_size"))
        .filter("group_size > 1")
    )
    duplicates = texts.join(groups, "identity").select("text", "keeper", "group_size")
    return indexed_rows.join(duplicates, "text", "left").select(
        "text.doc_id",
        F.coalesce("keeper.doc_id", "text.doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keeper.first_row"), F.lit(True)).alias(
            "kept"
        ),
        F.lower(F.hex("text.digest")).alias("text_sha256"),
    )
