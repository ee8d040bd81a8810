"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are collapsed into one node.
2. Build an inverted index over the sketch values. Two sketches with enough overlap must share some
   of their rarest values, so each node is indexed only by pairs of those (prefix filtering).
3. Filter candidate pairs from each posting list by the Jaccard estimate from their union sketch.
4. Verify the remaining pairs on their full shingle sets and compute connected components.

Posting lists are never expanded into all pairs. Members are compared with the most central one,
the pivot, which connects a large cluster of near duplicates in linear time. Counting each member's
unique shingles prunes clusters that only share a template, also in linear time. Members still in
different components are compared exactly, in bounded tiles that emit only the connecting edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
)

from lapstrata.frames import Scratch
from lapstrata.llm.arrays import lengths_to_offsets, first_occurrence_mask, list_array
from lapstrata.llm.documents import KEY_TYPE, document_key, text_bytes
from lapstrata.llm.hashing import WHITE_SPACE, WordBatch
from lapstrata.llm.tasks import Columns, map_batches, map_texts, workspace
from lapstrata.llm.tiles import TILE_COLUMNS, assign_tiles
from lapstrata.operators.graph import linked_components
from lapstrata.operators.joins import lookup_join

# Number of standard errors an estimate may fall below the threshold. With the default settings,
# the false negative rate is under 1e-7 at the threshold and lower for more similar pairs.
ESTIMATE_SLACK = 6
# Approximate number of rows per tile side. A large shingle set counts as several rows.
TILE_ROWS = 512
SHINGLES_PER_ROW = 2048
COLUMNS_PER_BATCH = 4096
# Maximum number of node keys to broadcast before falling back to a sort-merge join.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length, similarity threshold and sketch size (k) for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two
    documents are near duplicates if their Jaccard similarity is at least ``min_percent`` percent.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.sketch_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"unusable settings: {self}")

    def suffices(self, overlap, size_a, size_b):
        """Check if an overlap meets the Jaccard threshold. Accepts scalars, arrays or Columns."""
        return 100 * overlap >= self.min_percent * (size_a + size_b - overlap)

    def links(self, text_a: bytes, text_b: bytes) -> bool:
        """Check if two non-blank texts are near duplicates, using exact (unhashed) shingles."""
        a, b = (_shingle_set(text, self.shingle_words) for text in (text_a, text_b))
        return self.suffices(len(a & b), len(a), len(b))

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = WordBatch.of(texts, WHITE_SPACE)
        starts, offsets = words.run_starts(self.shingle_words)
        shingles = words.run_hashes(self.shingle_words)[starts]
        sorted_hashes = (
            np.sort(shingles[start:end]) for start, end in pairwise(offsets)
        )
        return [values[first_occurrence_mask(values)] for values in sorted_hashes]


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component, and the document with that
    id is kept. Null and blank texts match nothing. Duplicate rows are each reported, and rows that
    only share an id are compared by their own texts. ``component_id`` is null only if the component
    has no non-null id. Long texts are not truncated, and other columns are ignored.
    """
    return _compute_groups(docs, similarity).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. On ties, the same text is selected in every run.
    """
    canonical_keys = _compute_groups(docs, similarity).where("chosen").select("doc")
    rows = docs.select(struct("*").alias("row"), document_key(docs))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    deduplicated = rows.withColumn("copy", row_number).where("copy = 1")
    return deduplicated.join(canonical_keys, "doc", "left_semi").select("row.*")


def required_overlap(size: str, similarity: SimilarityConfig) -> str:
    """Return SQL for the minimum overlap in a union sketch that a set of the given size needs.

    The union sketch is a sample without replacement from the union, whose size is at most ``size``
    divided by the threshold. No error margin is needed when the sample covers the whole union.
    """
    k = similarity.sketch_size
    threshold = similarity.min_percent / 100
    expected = f"least({size}, {k}) * {similarity.min_percent} / 100"
    unsampled_fraction = f"greatest(0, 1 - {k * threshold}D / {size})"
    std_error = f"sqrt({k * threshold * (1 - threshold)}D * {unsampled_fraction})"
    return f"greatest(1, ceil({expected} - {ESTIMATE_SLACK} * {std_error}))"


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(docs), text_bytes(docs))
    with workspace(docs.sparkSession, "near-duplicates") as checkpoints:
        members, nodes = _deduplicate_shingle_sets(texts, similarity, checkpoints)
        components = _find_components(texts, nodes, similarity, checkpoints)
        assigned = lookup_join(
            members.where("node IS NOT NULL"), components, ["node"], "left"
        )
        assigned = assigned.selectExpr(
            "doc", "size", "coalesce(component, node) AS component"
        )
        canonical_doc = expr("min(struct(doc.doc_id IS NULL, doc)).doc AS first")
        grouped = lookup_join(
            assigned, assigned.groupBy("component").agg(canonical_doc), ["component"]
        )
        blank_docs = members.where("node IS NULL").selectExpr(
            "doc", "size", "doc AS first"
        )
        return checkpoints.result(
            blank_docs.unionByName(grouped.drop("component")).selectExpr(
                "doc",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "doc.doc_id <=> first.doc_id AS kept",
                "doc = first AS chosen",
            )
        )


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, checkpoints: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each row's node (null if blank) and each node's sketch and representative document."""

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.hashed_sets(batch["text"])
        sketches = [values[: similarity.sketch_size] for values in shingle_sets]
        return {
            "doc": batch["doc"],
            "size": [len(values) for values in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(values) for values in shingle_sets],
            "sketch": list_array(
                np.concatenate(sketches), lengths_to_offsets([*map(len, sketches)])
            ),
        }

    schema = f"doc {KEY_TYPE}, size bigint, digest binary, sketch array<bigint>"
    doc_sketches = checkpoints.keep(map_texts(texts, compute_sketches, schema))
    distinct_sets = doc_sketches.where("size > 0").dropDuplicates(["digest"])
    nodes = checkpoints.keep(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )
    members = lookup_join(
        doc_sketches.drop("sketch"), nodes.select("digest", "node"), ["digest"], "left"
    )
    members = checkpoints.keep(members.drop("digest"))
    checkpoints.release(doc_sketches)
    return members, nodes


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    checkpoints: Scratch,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    pivot_pairs = _build_pivot_pairs(nodes, similarity, checkpoints)
    endpoints = pivot_pairs.select(explode(array("pivot", "node")).alias("node"))
    candidate_ids, counts = checkpoints.keep_counted(endpoints.distinct())
    join_hint = "broadcast" if counts["rows"] <= MAX_BROADCAST_KEYS else "merge"
    candidates = checkpoints.keep(
        nodes.join(candidate_ids.hint(join_hint), "node", "left_semi")
    )
    checkpoints.release(nodes)
    texts = lookup_join(
        texts, candidates.select("doc", "node").hint(join_hint), ["doc"]
    ).drop("doc")
    texts = checkpoints.keep(texts.dropDuplicates(["node"]))

    sizes = col("size"), col("pivot_size")
    size_filtered = pivot_pairs.where(similarity.suffices(least(*sizes), *sizes))
    sketch_filtered = _join_pair_column(size_filtered, candidates, "sketch").where(
        _sketch_overlap_condition(similarity)
    )
    edges = _verify_pairs(
        _join_pair_column(sketch_filtered.select("pivot", "node"), texts, "text"),
        similarity,
    )
    components = linked_components(edges, checkpoints)

    unresolved = checkpoints.keep(_cross_component_stars(pivot_pairs, components))
    unresolved = _prune_by_upper_bound(unresolved, texts, similarity, checkpoints)
    bridge_edges, counts = checkpoints.keep_counted(
        _bridges(unresolved, texts, similarity)
    )
    if not counts["rows"]:
        return components
    merged = linked_components(bridge_edges, checkpoints)
    relabelled = lookup_join(
        components, merged.toDF("component", "label"), ["component"], "left"
    )
    return relabelled.selectExpr(
        "node", "coalesce(label, component) AS component"
    ).union(merged.join(components, "node", "left_anti"))


def _shared_sketch_values(nodes: DataFrame, checkpoints: Scratch) -> DataFrame:
    """Return each node's sketch values that occur in multiple sketches, with their ``count``."""
    sketch_values = nodes.selectExpr("node", "size", "explode(sketch) AS value")
    counts = checkpoints.keep(sketch_values.groupBy("value").count().where("count > 1"))
    shared_values = checkpoints.keep(lookup_join(sketch_values, counts, ["value"]))
    checkpoints.release(counts)
    return shared_values


def _build_inverted_index(
    shared_values: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``key`` of each posting list a node is in, with its centrality (``company``).

    With values ordered rarest first, the first ones two sketches share precede the rest of their
    overlap, so the most frequent values need no entry (prefix filtering). In a large corpus even
    rare values are shared by chance, so values are partitioned into classes and each key is a pair
    from one class. If there are more shared values than classes, two must be in the same class
    (Wang et al., SIGMOD 2016). Sets that can match on fewer values are also indexed by single ones.
    """
    k = similarity.sketch_size
    threshold = similarity.min_percent / 100
    margin = ESTIMATE_SLACK * math.sqrt(k * threshold * (1 - threshold))
    num_classes = max(0, int((k * threshold**2 - margin) / 2))
    needs_single_keys = (
        f"floor({threshold**2}D * size) <= {num_classes}" if num_classes else "true"
    )

    node_window = Window.partitionBy("node")
    class_window = Window.partitionBy(
        "node", pmod("value", lit(max(1, num_classes)))
    ).orderBy("value")
    preceding_window = class_window.rowsBetween(Window.unboundedPreceding, -1)
    partners_sql = f"""
        concat(if({bool(num_classes)} AND required > {num_classes}, classmates, array()),
               if({needs_single_keys} AND remaining >= required, array(value), array()))
    """
    return (
        shared_values.withColumn("company", F.sum(log("count")).over(node_window))
        .withColumn(
            "remaining",
            F.row_number().over(node_window.orderBy(desc("count"), "value")),
        )
        .withColumn("required", expr(required_overlap("size", similarity)))
        .where(f"remaining >= required - {num_classes}")
        .withColumn("classmates", collect_list("value").over(preceding_window))
        .selectExpr("*", f"explode({partners_sql}) AS partner")
        .selectExpr("xxhash64(partner, value) AS key", "company", "node", "size")
    )


def _build_pivot_pairs(
    nodes: DataFrame, similarity: SimilarityConfig, checkpoints: Scratch
) -> DataFrame:
    """Pair each ``pivot`` with every other ``node`` in its posting lists, including both sizes.

    A list's pivot is its most central member, and a pivot's pairs form a star. A node's ``home`` is
    its most central pivot. A star is dropped as redundant if its nodes all share one other home.
    """
    shared_values = _shared_sketch_values(nodes, checkpoints)
    postings = checkpoints.keep(_build_inverted_index(shared_values, similarity))
    checkpoints.release(shared_values)
    pivot = F.max(struct("company", "node", "size")).alias("top")
    pivots = (
        postings.groupBy("key")
        .agg(pivot, count("*").alias("members"))
        .where("members > 1")
    )
    members = checkpoints.keep(
        lookup_join(postings, pivots, ["key"])
        .groupBy("node", "size")
        .agg(collect_set("top").alias("tops"))
        .selectExpr(
            "node", "size", "array_max(tops).node AS home", "explode(tops) AS top"
        )
        .selectExpr(
            "top.node AS pivot", "top.size AS pivot_size", "node", "size", "home"
        )
    )
    home_ranges = members.groupBy("pivot").agg(
        F.min("home").alias("low"), F.max("home").alias("high")
    )
    required_pivots = home_ranges.where("low != high OR low = pivot")
    pivot_pairs = lookup_join(
        members.where("node != pivot").drop("home"),
        required_pivots,
        ["pivot"],
        "left_semi",
    )
    pivot_pairs = checkpoints.keep(pivot_pairs)
    checkpoints.release(postings, members)
    return pivot_pairs


def _join_pair_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` for the node, then the pivot, to avoid shuffling repeated pivot values."""
    node_values = nodes.select("node", column)
    pivot_values = node_values.toDF("pivot", f"pivot_{column}")
    return lookup_join(
        lookup_join(pairs, node_values, ["node"]), pivot_values, ["pivot"]
    )


def _sketch_overlap_condition(similarity: SimilarityConfig) -> str:
    """Return SQL checking that both sketches share enough of their union's k smallest values."""
    min_overlaps = ", ".join(
        required_overlap(size, similarity) for size in ("size", "pivot_size")
    )
    union_sketch = f"slice(sort_array(array_union(sketch, pivot_sketch)), 1, {similarity.sketch_size})"
    intersection = (
        f"array_intersect(array_intersect(sketch, pivot_sketch), {union_sketch})"
    )
    return f"size({intersection}) >= greatest({min_overlaps})"


def _verify_pairs(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            text_pairs = zip(batch["pivot_text"], batch["text"])
            matches = batch.filter(
                [similarity.links(a.as_py(), b.as_py()) for a, b in text_pairs]
            )
            yield {"a": matches["pivot"], "b": matches["node"]}

    return map_batches(pairs, verify, "a bigint, b bigint")


def _cross_component_stars(pivot_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return stars that span components, flagging nodes outside the largest as ``outsider``."""
    members = lookup_join(pivot_pairs, components, ["node"], "left")
    members = members.selectExpr(
        "pivot", "node", "size", "coalesce(component, node) AS component"
    )
    component_sizes = members.groupBy("pivot", "component").count()
    pivot_stats = component_sizes.groupBy("pivot").agg(
        count("*").alias("components"),
        expr("max(struct(count, component)).component AS largest"),
    )
    return lookup_join(members, pivot_stats.where("components > 1"), ["pivot"]).select(
        *members.columns, expr("component != largest AS outsider")
    )


def _prune_by_upper_bound(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoints: Scratch,
) -> DataFrame:
    """Drop members of large stars whose similarity upper bound is below the threshold.

    The best possible match has all of a member's non-unique shingles and the star's minimum number
    of rare shingles. Any of those the member cannot share only enlarge the union. Shingle counts
    cover large stars only and do not bound matches elsewhere, so other stars are left unchanged.
    """
    large_stars = unresolved.groupBy("pivot").count().where(col("count") > TILE_ROWS)
    large_star_members = lookup_join(unresolved, large_stars, ["pivot"], "left_semi")
    node_ids, counts = checkpoints.keep_counted(
        large_star_members.select("node").distinct()
    )
    if not counts["rows"]:
        return unresolved
    rare_counts = checkpoints.keep(
        _count_rare_shingles(texts.join(node_ids, "node", "left_semi"), similarity)
    )
    members = lookup_join(large_star_members, rare_counts, ["node"], "left").fillna(
        {"own": 0, "rare": 0}
    )
    min_rare_counts = members.groupBy("pivot").agg(F.min("rare").alias("fewest"))
    max_overlap = expr("size - own")
    min_unshared = expr("greatest(0, fewest - (rare - own))")
    can_match = similarity.suffices(
        max_overlap, col("size"), max_overlap + min_unshared
    )
    remaining = (
        lookup_join(members, min_rare_counts, ["pivot"])
        .where(can_match)
        .select(*unresolved.columns)
    )
    return checkpoints.keep(
        remaining.unionByName(
            lookup_join(unresolved, large_stars, ["pivot"], "left_anti")
        )
    )


def _count_rare_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the shingles of each ``node`` that are ``rare`` or unique (``own``) in these texts."""

    def build_postings(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.hashed_sets(batch["text"])
        values = np.concatenate(shingle_sets)
        nodes = np.repeat(batch["node"].to_numpy(), [*map(len, shingle_sets)])
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(first_occurrence_mask(values[order]))
        posting_lists = list_array(nodes[order], np.append(starts, len(order)))
        return {"value": values[order[starts]], "nodes": posting_lists}

    postings = map_texts(texts, build_postings, "value bigint, nodes array<bigint>")
    frequencies = postings.groupBy("value").agg(F.sum(F.size("nodes")).alias("holders"))
    return (
        lookup_join(postings, frequencies.where(col("holders") <= TILE_ROWS), ["value"])
        .select(explode("nodes").alias("node"), "holders")
        .groupBy("node")
        .agg(count("*").alias("rare"), expr("count_if(holders = 1) AS own"))
    )


def _bridges(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each ``outsider`` with its star's members."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("outsider", "descending"), ("node", "ascending")])
        num_left = tile["outsider"].to_numpy().sum()
        tile_texts = tile["text"].combine_chunks()
        shingle_sets = similarity.hashed_sets(tile_texts)
        sizes = np.array([*map(len, shingle_sets)])
        labels = tile["component"].to_numpy().copy()
        overlaps = _intersection_sizes(shingle_sets, num_left)
        is_similar = similarity.suffices(
            overlaps, sizes[:num_left, None], sizes[num_left:]
        )
        edges = []
        for a in np.flatnonzero(is_similar.any(axis=1)):
            for b in num_left + np.flatnonzero(
                is_similar[a] & (labels[num_left:] != labels[a])
            ):
                if labels[a] != labels[b] and similarity.links(
                    *tile_texts.take([a, b]).to_pylist()
                ):
                    edges.append((labels[a], labels[b]))
                    labels[labels == labels[b]] = labels[a]
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], names=["a", "b"])

    weight = greatest(lit(1), col("size") / SHINGLES_PER_ROW)
    sides = unresolved.where("outsider"), unresolved.withColumn("outsider", lit(False))
    left, right = assign_tiles(*sides, ["pivot"], TILE_ROWS, weight)
    tiles = lookup_join(left.unionByName(right), texts, ["node"]).groupBy(
        "pivot", *TILE_COLUMNS
    )
    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")


def _intersection_sizes(sets: list[np.ndarray], num_left: int) -> np.ndarray:
    """Return the pairwise intersection sizes between the first ``num_left`` sets and the rest."""
    rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    columns, values = pd.factorize(np.concatenate(sets))
    seen = np.zeros((2, len(values)), bool)
    seen[(rows >= num_left).astype(int), columns] = True
    on_both_sides = seen.all(axis=0)
    is_shared = on_both_sides[columns]
    rows = rows[is_shared]
    columns = (np.cumsum(on_both_sides) - 1)[columns[is_shared]]
    overlaps = np.zeros((num_left, len(sets) - num_left), np.int64)
    num_columns = on_both_sides.sum()
    for start in range(0, num_columns, COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(COLUMNS_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
    return overlaps


@lru_cache(2)
def _shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )
