"""Near-duplicate detection using bottom-k sketches (Broder, 1997).

A single hash function maps each shingle to 64 bits, and a text's sketch is its k smallest hashes.

1. Texts with identical shingle sets are deduplicated into one node.
2. An inverted index of sketch values finds overlapping sketches. A matching pair must share most of its values, so each
   node is indexed only by its rarest ones (prefix filtering), and common boilerplate produces almost no postings.
3. The k smallest values across two sketches are a uniform sample of the union of the two sets. The fraction present in
   both estimates the similarity and is used to prune pairs that are clearly below the threshold.
4. The remaining pairs are verified with the exact Jaccard similarity of the full sets.

Short posting lists are self-joined to generate candidate pairs. Long lists hold variants of one text, which sketches
cannot distinguish well enough, so their nodes are reindexed by the rarest shingles of their full sets. Each node is
first compared only with each list's representative, which connects a cluster of near duplicates with few comparisons
per node. After that, only nodes in different components are compared, unless the size, positional or parity filter rules
them out. Posting lists are never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.components import connected_components
from tarnhouse.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    replicate_rows,
    row_key,
)
from tarnhouse.llm.words import (
    Words,
    iter_blocks,
    positions_within_runs,
    splitmix64_hash,
)
from tarnhouse.llm.workspace import Workspace

_SKETCH_SCHEMA = "doc_id LONG, row_key BINARY, row LONG, set_key BINARY, size LONG, sketch ARRAY<LONG>, parity ARRAY<LONG>"
_PARITY_LONGS = 16
_MAX_SHORT_LIST_SIZE = 16
_MEMBERS_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates: their sets of word shingles have a Jaccard similarity of ``min_percent``.

    ``miss_rate`` bounds the chance that the sketches rule out a pair that is just at the threshold. For more similar
    pairs it is far smaller, and for sets that fit into a sketch it is zero.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-6

    def max_difference(self, total_size: Column) -> Column:
        """How many shingles two near duplicates may differ in, given the sum of their sizes."""
        return F.floor(total_size * (100 - self.min_percent) / (100 + self.min_percent))

    def max_unshared(self, total_size: Column) -> Column:
        """How many values of their union sketch two near duplicates may differ in, given the sum of their sizes."""
        k = self.sketch_size
        threshold = self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k + 1)
        )
        sampling_bound = k - max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )
        return F.least(F.lit(sampling_bound), self.max_difference(total_size))

    def min_overlap(
        self, size: Column, min_other_size: Column, max_other_size: Column
    ) -> Column:
        """Return the minimum sketch overlap between a set and any near duplicate in the given size range."""
        full_set_overlap = F.ceil(
            (size + min_other_size) * self.min_percent / (100 + self.min_percent)
        )
        return F.least(
            full_set_overlap,
            self.sketch_size - self.max_unshared(size + max_other_size),
        )

    def reach(self, size: Column, n_shared: Column) -> Column:
        """Return the maximum size of a near duplicate that shares only ``n_shared`` shingles with a set of ``size``."""
        return F.floor(n_shared * (100 + self.min_percent) / self.min_percent) - size

    def is_possible(self, left: Column, right: Column) -> Column:
        """Check whether two structs of ``size`` and ``parity`` pass the parity bitmap filter.

        Each shingle flips one bit of its set's bitmap, so the Hamming distance is a lower bound on the size of the
        symmetric difference.
        """
        hamming_distance = sum(
            F.bit_count(left.parity[n].bitwiseXOR(right.parity[n]))
            for n in range(_PARITY_LONGS)
        )
        return hamming_distance <= self.max_difference(left.size + right.size)

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Check whether two structs of ``size`` and ``sketch`` pass the union sketch filter."""
        union = F.slice(
            F.sort_array(F.array_union(left.sketch, right.sketch)), 1, self.sketch_size
        )
        unshared = F.array_except(union, F.array_intersect(left.sketch, right.sketch))
        return F.size(unshared) <= self.max_unshared(left.size + right.size)

    def is_met(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two structs of ``shingles`` meets the threshold."""
        n_shared = F.size(F.array_intersect(left.shingles, right.shingles)).cast("long")
        total_size = F.size(left.shingles).cast("long") + F.size(right.shingles)
        return (100 + self.min_percent) * n_shared >= self.min_percent * total_size


def near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group the documents that a chain of near duplicates connects.

    Words are separated by ASCII white space, with A to Z lowered. A text shorter than a shingle is one shingle. A null
    or empty text has none and is linked with nothing.

    Returns a row for each input row: ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` (the group's smallest
    id) and ``kept``. Exactly one row of each group is kept, that with the smallest id, even if it is repeated. A null
    id comes after all others, and an empty table gives no rows.
    """
    texts = limit_arrow_batch_size(
        select_id_and_text(documents, row_key().alias("row_key"))
    )
    with Workspace(documents.sparkSession, "near-duplicates") as workspace:
        numbered = texts.withColumn("row", F.monotonically_increasing_id())
        sketches = workspace.store(
            numbered.mapInArrow(partial(_sketch_batches, likeness), _SKETCH_SCHEMA)
        )
        nodes = workspace.store(
            sketches.filter("size > 0")
            .dropDuplicates(["set_key"])
            .withColumnRenamed("row", "node")
        )
        components = _find_duplicate_components(workspace, texts, nodes, likeness)

        groups = nodes.join(components, "node", "left").selectExpr(
            "set_key", "coalesce(component, node) AS group"
        )
        members = workspace.store(
            sketches.join(workspace.store(groups), "set_key", "left").selectExpr(
                "doc_id", "row_key", "row", "size", "coalesce(group, row) AS group"
            )
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", "row"
        )
        canonical_rows = workspace.store(
            members.groupBy("group").agg(F.min(sort_key).alias("keeper"))
        )
        return workspace.result(
            members.join(canonical_rows, "group").selectExpr(
                "doc_id",
                "row_key",
                "size AS n_shingles",
                "keeper.doc_id AS component_id",
                "row = keeper.row AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, preserving all columns."""
    copy_counts = near_duplicates(documents, likeness).selectExpr(
        "row_key AS key", "int(kept) AS copies"
    )
    return replicate_rows(documents, row_key(), copy_counts)


def _find_duplicate_components(
    workspace: Workspace, texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs, long_list_ids = _find_sketch_candidates(workspace, nodes, likeness)
    candidates = workspace.store(
        nodes.join(_get_candidate_nodes(workspace, pairs, long_list_ids), "node")
    )
    pairs = _filter_by_sketch(
        workspace,
        _filter_by_parity(workspace, pairs, candidates, likeness),
        candidates,
        likeness,
    )

    keys = candidates.join(
        _get_candidate_nodes(workspace, pairs, long_list_ids), "node"
    ).select("row_key", "node")
    candidate_texts = texts.join(workspace.store_for_join(keys), "row_key").select(
        "node", "text"
    )
    shingle_sets = candidate_texts.mapInArrow(
        partial(_shingle_batches, likeness), "node LONG, shingles ARRAY<LONG>"
    )
    shingle_sets = workspace.store(shingle_sets.dropDuplicates(["node"]))

    edges = _filter_pairs(workspace, pairs, shingle_sets, likeness.is_met)
    if not long_list_ids.isEmpty():
        long_list_nodes = workspace.store(
            candidates.join(long_list_ids, "node").join(
                shingle_sets.join(long_list_ids, "node"), "node"
            )
        )
        edges = edges.union(_link_long_list_nodes(workspace, long_list_nodes, likeness))
    return connected_components(workspace, edges)


def _find_sketch_candidates(
    workspace: Workspace, nodes: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate (``node``, ``other``) pairs from short posting lists, and the ``node`` ids in long lists."""
    size = F.col("size")
    min_percent = likeness.min_percent
    min_overlap = likeness.min_overlap(
        size, F.ceil(size * min_percent / 100), F.floor(size * 100 / min_percent)
    )
    postings = _build_prefix_index(workspace, nodes, "sketch", min_overlap).select(
        "value", "node", "size", "n_left"
    )
    list_sizes = workspace.store(postings.groupBy("value").count().filter("count > 1"))
    postings = workspace.store(postings.join(list_sizes, "value"))

    is_short = F.col("count") <= _MAX_SHORT_LIST_SIZE
    members = postings.filter(is_short).select(
        "value", F.struct("node", "size", "n_left")
    )
    left, right = F.col("one"), F.col("two")
    pairs = (
        members.toDF("value", "one")
        .join(members.toDF("value", "two"), "value")
        .filter(left.node < right.node)
        .filter(
            100 * F.least(left.size, right.size)
            >= min_percent * F.greatest(left.size, right.size)
        )
        .filter(
            F.least(left.n_left, right.n_left)
            >= likeness.min_overlap(left.size, right.size, right.size)
        )
        .selectExpr("one.node", "two.node AS other")
    )
    return workspace.store(pairs.distinct()), workspace.store_for_join(
        postings.filter(~is_short).select("node").distinct()
    )


def _get_candidate_nodes(
    workspace: Workspace, pairs: DataFrame, long_list_ids: DataFrame
) -> DataFrame:
    return workspace.store_for_join(
        pairs.selectExpr("explode(array(node, other)) AS node")
        .union(long_list_ids)
        .distinct()
    )


def _link_long_list_nodes(
    workspace: Workspace, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Enough pairs of ``node`` and ``other`` to connect all near duplicates among the members of long lists."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidate_pairs = _filter_by_sketch(workspace, pairs, nodes, likeness)
        return _filter_pairs(
            workspace,
            candidate_pairs,
            nodes.select("node", "shingles"),
            likeness.is_met,
        )

    size = F.col("size")
    postings = _build_prefix_index(
        workspace, nodes, "shingles", F.ceil(size * likeness.min_percent / 100)
    )
    postings = postings.withColumn("reach", likeness.reach(size, F.col("n_left")))
    representative_edges = verify_pairs(
        _filter_by_parity(
            workspace, _pair_with_representatives(workspace, postings), nodes, likeness
        )
    )
    components = connected_components(workspace, representative_edges)

    labels = nodes.join(components, "node", "left").selectExpr(
        "node", "parity", "coalesce(component, node) AS family"
    )
    cross_component_edges = verify_pairs(
        _find_cross_component_pairs(
            workspace, postings, workspace.store(labels), likeness
        )
    )
    return components.toDF("node", "other").union(
        cross_component_edges.select("family", "other_family")
    )


def _build_prefix_index(
    workspace: Workspace, nodes: DataFrame, values: str, min_overlap: Column
) -> DataFrame:
    """Index each node by its rarest ``values``, given that it shares at least ``min_overlap`` with any near duplicate.

    If two nodes share n values, the rarest of these is followed by n - 1 more in each, so a node's n - 1 most frequent
    values need not be indexed. Values unique to one node are also skipped. ``n_left`` counts the node's values from
    ``value`` onward, ``previous`` is the preceding value, and ``typicality`` scores its overlap with other nodes.
    """
    node_values = nodes.select("node", "size", F.explode(values).alias("value"))
    frequencies = workspace.store(
        node_values.groupBy("value").count().filter("count > 1")
    )
    prefixes = workspace.store(
        node_values.join(frequencies.hint("shuffle_hash"), "value")
        # A node's values are scattered across partitions, so map-side aggregation would not reduce the shuffle.
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            F.collect_list(F.struct("count", "value")).alias("shared"),
            F.count("*").alias("n_shared"),
            (F.sum("count") / F.sqrt("size")).alias("typicality"),
        )
        .filter(F.col("n_shared") >= min_overlap)
        .withColumn(
            "shared",
            F.slice(
                F.sort_array("shared").value,
                1,
                (F.col("n_shared") - min_overlap + 1).cast("int"),
            ),
        )
    )
    return prefixes.select(
        "*", F.posexplode("shared").alias("pos", "value")
    ).selectExpr(
        "value",
        "node",
        "size",
        "typicality",
        "n_shared - pos AS n_left",
        "get(shared, pos - 1) AS previous",
    )


def _pair_with_representatives(workspace: Workspace, postings: DataFrame) -> DataFrame:
    """Pair each node with the highest-``typicality`` node of each of its lists, if that size is at most ``reach``."""
    representatives = workspace.store(
        postings.groupBy("value").agg(
            F.max(F.struct("typicality", "node", "size")).alias("leader")
        )
    )
    pairs = postings.join(representatives, "value").filter(
        "node != leader.node AND leader.size <= reach"
    )
    return workspace.store(pairs.selectExpr("node", "leader.node AS other").distinct())


def _find_cross_component_pairs(
    workspace: Workspace,
    postings: DataFrame,
    labels: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return candidate pairs that share a posting list but belong to different components (``family``).

    A pair only has to pass the filters in the list of its rarest shared value. Nodes in a list's largest component are
    never compared with each other. The remaining nodes probe only those blocks whose minimum ``size`` and maximum
    ``reach`` allow a match.
    """
    blocked_postings = _assign_posting_blocks(
        workspace,
        postings.drop("typicality", "n_left").join(
            labels.select("node", "family"), "node"
        ),
    )
    block_stats = blocked_postings.groupBy("value", "block").agg(
        F.min("size").alias("min_size"), F.max("reach").alias("max_reach")
    )
    block_probes = workspace.store(
        blocked_postings.filter("NOT in_largest")
        .drop("block")
        .join(workspace.store(block_stats), "value")
        .filter("min_size <= reach AND size <= max_reach")
    )
    member = F.struct(
        "node", "family", "in_largest", "size", "reach", "previous", "parity"
    )
    probes, targets = (
        side.join(labels.select("node", "parity"), "node").select(
            "value", "block", member.alias(name)
        )
        for name, side in (("guest", block_probes), ("host", blocked_postings))
    )
    probe, target = F.col("guest"), F.col("host")
    should_compare = (
        (target.in_largest | (probe.family < target.family))
        & (target.size <= probe.reach)
        & (probe.size <= target.reach)
        & F.coalesce(probe.previous != target.previous, F.lit(True))
    )
    return workspace.store(
        probes.join(targets, ["value", "block"])
        .filter(F.when(should_compare, likeness.is_possible(probe, target)))
        .selectExpr(
            "guest.node",
            "guest.family",
            "host.node AS other",
            "host.family AS other_family",
        )
        .distinct()
    )


def _assign_posting_blocks(workspace: Workspace, postings: DataFrame) -> DataFrame:
    """Keep posting lists that span multiple components, and assign each posting a ``block`` of similar-sized nodes."""
    multi_component_lists = workspace.store(
        postings.groupBy("value", "family")
        .count()
        .groupBy("value")
        .agg(
            F.max(F.struct("count", "family")).family.alias("largest"),
            F.count("*").alias("n_families"),
        )
        .filter("n_families > 1")
    )
    size_counts = workspace.store(
        postings.groupBy("value", "size")
        .count()
        .join(multi_component_lists, "value")
        .withColumn(
            "n_smaller",
            F.sum("count").over(Window.partitionBy("value").orderBy("size"))
            - F.col("count"),
        )
    )
    return workspace.store(
        postings.join(size_counts, ["value", "size"]).selectExpr(
            *postings.columns,
            "family = largest AS in_largest",
            f"(n_smaller + pmod(hash(node), count)) DIV {_MEMBERS_PER_BLOCK} AS block",
        )
    )


def _filter_by_parity(
    workspace: Workspace, pairs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    return _filter_pairs(
        workspace, pairs, nodes.select("node", "size", "parity"), likeness.is_possible
    )


def _filter_by_sketch(
    workspace: Workspace, pairs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    return _filter_pairs(
        workspace, pairs, nodes.select("node", "size", "sketch"), likeness.is_plausible
    )


def _filter_pairs(
    workspace: Workspace,
    pairs: DataFrame,
    features: DataFrame,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose rows in ``features`` satisfy ``predicate``."""
    features = features.select("node", F.struct("*"))
    joined = pairs.join(features.toDF("node", "one"), "node").join(
        features.toDF("other", "two"), "other"
    )
    return workspace.store(
        joined.filter(predicate(F.col("one"), F.col("two"))).select(*pairs.columns)
    )


def _sketch_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shingle_sets = _shingle_sets(block["text"], likeness.shingle_words)
        sketches = [values[: likeness.sketch_size] for values in shingle_sets]
        yield (
            block.drop_columns("text")
            .append_column(
                "set_key",
                pa.array([xxhash.xxh3_128_digest(values) for values in shingle_sets]),
            )
            .append_column("size", pa.array([len(values) for values in shingle_sets]))
            .append_column("sketch", pa.array(sketches, pa.list_(pa.int64())))
            .append_column(
                "parity",
                pa.array(map(_parity_bitmap, shingle_sets), pa.list_(pa.int64())),
            )
        )


def _shingle_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shingle_sets = pa.array(
            _shingle_sets(block["text"], likeness.shingle_words), pa.list_(pa.int64())
        )
        yield block.drop_columns("text").append_column("shingles", shingle_sets)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = rolling_hashes = words.hashes()
    for _ in range(shingle_words - 1):
        rolling_hashes = word_hashes + splitmix64_hash(
            words.previous(rolling_hashes, 0)
        )
    first_shingle_end = np.minimum(words.lengths, shingle_words) - 1
    shingles = splitmix64_hash(
        rolling_hashes[
            positions_within_runs(words.lengths) >= first_shingle_end[words.owners]
        ]
    ).view(np.int64)
    end_offsets = np.cumsum(
        np.minimum(words.lengths - first_shingle_end, words.lengths)
    )
    return [
        _deduplicate_sorted(np.sort(values))
        for values in np.split(shingles, end_offsets[:-1])
    ]


def _parity_bitmap(values: np.ndarray) -> np.ndarray:
    n_bits = 64 * _PARITY_LONGS
    return np.packbits(
        np.bincount(values & n_bits - 1, minlength=n_bits).astype(np.uint8) & 1
    ).view(np.int64)


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
