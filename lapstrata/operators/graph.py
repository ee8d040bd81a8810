"""Graph algorithms on membership tables, where two members are adjacent if they share a group.

Groups are never expanded into all pairs, so the work is linear in the number of memberships. Each
iteration is checkpointed to a table, which truncates lineage and tolerates executor loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from lapstrata.frames import Scratch, union_all
from lapstrata.operators.joins import lookup_join

# Number of Arrow batches a task holds in memory at once; about a million edges by default.
BATCHES_PER_CHUNK = 100
LINKS_PER_TASK = 250_000
HOPS_PER_PRUNING = 8


def connected_components(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Label each member that has at least one edge with its connected ``component``.

    Each group is converted to a star graph centred on its smallest member.
    """
    centres = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("a"))
    edges = lookup_join(memberships, centres, group_cols).selectExpr(
        "a", f"{member_col} AS b"
    )
    with Scratch(memberships.sparkSession, "components") as checkpoints:
        return checkpoints.hand_over(linked_components(edges, checkpoints)).toDF(
            member_col, "component"
        )


def linked_components(edges: DataFrame, checkpoints: Scratch) -> DataFrame:
    """Map each ``node`` of the edge list (``a``, ``b``) to its connected ``component``.

    A component is labelled with one of its nodes. The result is stored in ``checkpoints``.

    The graph is contracted until no edges remain. Each chunk of edges yields a candidate root for
    its nodes, and each node merges into the candidate with the lowest hash. Hashing shrinks the
    graph by a constant factor even when chunks hold only scattered edges of long paths
    (Bögeholz, Brand and Todor, ICDE 2020).
    """

    def normalise_and_checkpoint(raw_edges: DataFrame) -> tuple[DataFrame, int]:
        normalised = raw_edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        checkpointed, metrics = checkpoints.keep_counted(normalised.distinct())
        return checkpointed, metrics["rows"]

    edges, edge_count = normalise_and_checkpoint(edges)
    mappings = []
    for salt in itertools.count():
        min_hash_root = expr(f"min_by(root, xxhash64(root, {salt})) AS component")
        # Larger chunks contract more, so coalesce edges that are spread over many small files.
        coalesced = edges.coalesce(1 + edge_count // LINKS_PER_TASK)
        mapping = checkpoints.keep(
            _local_component_roots(coalesced).groupBy("node").agg(min_hash_root)
        )
        mappings.append(mapping)
        relabelled = edges
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            relabelled = lookup_join(
                relabelled, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            relabelled = relabelled.selectExpr(
                f"component AS {endpoint}", other_endpoint
            )
        contracted, edge_count = normalise_and_checkpoint(relabelled)
        checkpoints.release(edges)
        edges = contracted
        if not edge_count:
            break

    checkpoints.release(edges)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "label"), ["component"], "left"
        )
        resolved = checkpoints.keep(
            joined.selectExpr("node", "coalesce(label, component) AS component")
        )
        checkpoints.release(mapping, labels)
        labels = resolved
    return labels


def hop_distances(
    memberships: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    origins: DataFrame,
) -> DataFrame:
    """Return each member reachable from ``origins`` with its shortest distance in ``hops``.

    ``via`` is the member's smallest predecessor on a shortest path.

    Uses breadth-first search. Each hop joins only the frontier, which Spark broadcasts while it
    is small. Edges into visited members are pruned every few hops, so the scans shrink too.
    """
    with Scratch(memberships.sparkSession, "distances") as checkpoints:
        # Two-member groups become direct edges, deduplicated across groups. A larger group is
        # expanded once, from its smallest member on the frontier.
        group_stats = memberships.groupBy(*group_cols).agg(
            count("*").alias("size"),
            F.min(member_col).alias("low"),
            F.max(member_col).alias("high"),
        )
        direct_edges = group_stats.filter("size = 2 AND low < high")
        direct_edges = direct_edges.selectExpr(
            f"stack(2, low, high, high, low) AS (via, {member_col})"
        )
        large_groups = lookup_join(
            memberships, group_stats.filter("size > 2"), group_cols, "left_semi"
        )
        edge_dfs = [
            checkpoints.keep(df.distinct())
            for df in (direct_edges, large_groups.select(*group_cols, member_col))
        ]

        null_via = f"nullif({member_col}, {member_col}) AS via"
        recent_levels, visited = [
            checkpoints.keep(origins.selectExpr(member_col, "0 AS hops", null_via))
        ], []
        for hops in itertools.count(1):
            direct_edges, large_groups = edge_dfs
            frontier = recent_levels[-1].selectExpr(f"{member_col} AS via")
            frontier_groups = large_groups.withColumnRenamed(member_col, "via").join(
                frontier, "via", "left_semi"
            )
            group_edges = lookup_join(
                large_groups,
                frontier_groups.groupBy(*group_cols).agg(F.min("via").alias("via")),
                group_cols,
            )
            candidates = direct_edges.join(frontier, "via", "left_semi").union(
                group_edges.select("via", member_col)
            )
            # A visited neighbour of the frontier can only be in the last two levels.
            unvisited = candidates.join(
                union_all(recent_levels[-2:]), member_col, "left_anti"
            ).groupBy(member_col)
            next_level, metrics = checkpoints.keep_counted(
                unvisited.agg(lit(hops).alias("hops"), F.min("via").alias("via"))
            )
            if not metrics["rows"]:
                return checkpoints.result(union_all([*visited, *recent_levels]))
            if len(recent_levels) == HOPS_PER_PRUNING:
                visited.append(checkpoints.keep(union_all(recent_levels)))
                pruned = (
                    df.join(visited[-1], member_col, "left_anti") for df in edge_dfs
                )
                checkpointed = [
                    checkpoints.keep(df.select(*original.columns))
                    for df, original in zip(pruned, edge_dfs)
                ]
                checkpoints.release(*edge_dfs, *recent_levels)
                edge_dfs, recent_levels = checkpointed, []
            recent_levels.append(next_level)


def _local_component_roots(edges: DataFrame) -> DataFrame:
    """Run union-find on each chunk of edges, mapping each node to the smallest connected node."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
            endpoints = np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            a, b = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "root": nodes[root]})

    node_type = dict(edges.dtypes)["a"]
    return edges.mapInArrow(find_roots, f"node {node_type}, root {node_type}")
