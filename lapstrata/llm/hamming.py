"""Exact top-k Hamming search over binary codes using incremental multi-index hashing.

Each code is split into m segments, and each segment is indexed separately. Two codes that differ
in fewer than m * (r + 1) bits differ in at most r bits in some segment. The search therefore probes
all indexes at increasing radius r, computes the full distance of each candidate, and stops for a
query once its k-th distance is below that bound (Norouzi, Punjani and Fleet, TPAMI 2014).

The high bits of a segment partition its index into cells. Spark routes each query to the cells
within the radius, and each cell looks up the low bits at the remaining radius.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    conv,
    expr,
    get,
    inline,
    isnan,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from lapstrata.frames import union_all
from lapstrata.llm.arrays import flatten_bytes, concat_ranges
from lapstrata.llm.tasks import Columns, map_batches, workspace
from lapstrata.llm.tiles import TILE_COLUMNS, assign_tiles
from lapstrata.operators.joins import lookup_join

CELL_BITS = 14
TILE_ROWS = 1 << 16
CANDIDATES_PER_BATCH = 1 << 20


def sign_code(vector: Column) -> Column:
    """Encode each component as a bit, set if positive and not NaN; null for null or empty input."""
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    digits = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return when(F.size(vector) > 0, unhex(array_join(digits, "")))


def find_nearest_codes(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's k nearest rows: ``query_id``, 1-based ``rank``, ``vec_id``, ``distance``.

    ``queries`` needs a ``query_id``, ``rows`` an integer ``vec_id``, and both a binary ``code``.
    Ties in Hamming distance are broken by ``vec_id``. Self-matches are included.

    Shorter codes are right-padded with zeros. Both inputs are deduplicated, and records with a null
    id or code are dropped. If there are fewer than k rows, all are returned for each query. An id
    with several codes is treated as one query or row per code. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = rows.select(col("vec_id").cast("bigint"), "code").dropna()
    queries = queries.select("query_id", "code").dropna()
    with workspace(rows.sparkSession, "hamming") as scratch:
        max_length_expr = "max(length(code))"
        rows, row_stats = scratch.keep_counted(rows, longest=max_length_expr)
        queries, query_stats = scratch.keep_counted(queries, longest=max_length_expr)
        code_bytes = max(1, row_stats["longest"] or 0, query_stats["longest"] or 0)
        padded_code = rpad("code", code_bytes, lit(b"\0"))
        queries = queries.withColumn("code", padded_code).distinct()
        # Among rows with the same code, only the k lowest ids can appear in a top-k result.
        indexed = _top_k_per_code(
            rows.withColumn("code", padded_code), k, "vec_id"
        ).drop("rank")
        indexed, stats = scratch.keep_counted(indexed)
        layout = _SegmentLayout.fitting(code_bytes, stats["rows"])
        index = layout.segmented(indexed)
        effective_k = min(k, stats["rows"])

        empty_neighbors = array().cast("array<struct<distance: int, vec_id: bigint>>")
        searching = (
            queries.select("code").distinct().withColumn("best", empty_neighbors)
        )
        finished = []
        for radius in itertools.count():
            bound = layout.segments * (radius + 1) - 1
            done = f"size(best) = {effective_k} AND forall(best, near -> near.distance <= {bound})"
            state, stats = scratch.keep_counted(
                _search_at_radius(searching, index, layout, radius, k).withColumn(
                    "done", expr(done)
                ),
                searching="count_if(NOT done)",
            )
            finished.append(state.filter("done"))
            searching = state.filter("NOT done").drop("done")
            if not stats["searching"]:
                break
        results = lookup_join(queries, union_all(finished), ["code"])
        ranked = results.select("query_id", posexplode("best").alias("place", "near"))
        return scratch.result(
            ranked.selectExpr(
                "query_id", "place + 1 AS rank", "near.vec_id", "near.distance"
            )
        )


@dataclass(frozen=True)
class _SegmentLayout:
    """Bit layout for splitting codes into segments, and segments into ``cell`` and ``low`` bits."""

    code_bytes: int
    segment_bits: int
    low_bits: int

    @classmethod
    def fitting(cls, code_bytes: int, rows: int) -> _SegmentLayout:
        """Choose a segment width of about log2(rows) bits, rounded up to whole hex digits."""
        segment_bits = min(4 * math.ceil(math.log2(rows + 2) / 4), 8 * code_bytes, 32)
        return cls(code_bytes, segment_bits, min(segment_bits, CELL_BITS))

    @property
    def segments(self) -> int:
        return math.ceil(8 * self.code_bytes / self.segment_bits)

    def segmented(self, codes: DataFrame) -> DataFrame:
        digits = self.segment_bits // 4
        hex_expr = f"rpad(hex(code), {self.segments * digits}, '0')"
        value = f"bigint(conv(substr({hex_expr}, segment * {digits} + 1, {digits}), 16, 10))"
        exploded = codes.withColumn(
            "segment", expr(f"explode(sequence(0, {self.segments - 1}))")
        )
        size = 1 << self.low_bits
        return exploded.selectExpr(
            "*", f"{value} DIV {size} AS cell", f"{value} % {size} AS low"
        )


def _search_at_radius(
    searching: DataFrame, index: DataFrame, layout: _SegmentLayout, radius: int, k: int
) -> DataFrame:
    """Update each query's ``best`` neighbors with candidates at exactly ``radius`` in a segment."""
    bound = coalesce(get("best", k - 1)["distance"], lit(8 * layout.code_bytes))
    segments = layout.segmented(searching.select("code", bound.alias("bound")))
    cell_keys = ["segment", "cell"]
    probes, entries = assign_tiles(
        _generate_probes(segments, layout, radius), index, cell_keys, TILE_ROWS
    )

    def search_tile(probe_tile: pa.Table, index_tile: pa.Table) -> pa.Table:
        parts = list(_search_cell(probe_tile, index_tile, layout, k)) or [
            np.empty((3, 0), np.int64)
        ]
        probe_idx, row_idx, distance = np.concatenate(parts, axis=1)
        return pa.table(
            [
                probe_tile["code"].take(probe_idx),
                distance.astype(np.int32),
                index_tile["vec_id"].take(row_idx),
            ],
            names=["code", "distance", "vec_id"],
        )

    matches = (
        probes.groupBy(*cell_keys, *TILE_COLUMNS)
        .cogroup(entries.groupBy(*cell_keys, *TILE_COLUMNS))
        .applyInArrow(search_tile, "code binary, distance int, vec_id bigint")
    )
    candidates = searching.select("code", inline("best")).unionByName(matches)
    neighbors = sort_array(collect_list(struct("distance", "vec_id"))).alias("found")
    top_k = (
        _top_k_per_code(candidates, k, "distance", "vec_id")
        .groupBy("code")
        .agg(neighbors)
    )
    return searching.join(top_k, "code", "left").selectExpr(
        "code", "coalesce(found, best) AS best"
    )


def _generate_probes(
    segments: DataFrame, layout: _SegmentLayout, radius: int
) -> DataFrame:
    """Generate a probe per cell within the radius; ``flips`` is the remaining low-bit radius."""

    def expand_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cell_flips = np.bitwise_count(
            np.arange(1 << (layout.segment_bits - layout.low_bits))
        )
        low_flips = radius - cell_flips.astype(np.int32)
        masks = np.flatnonzero((low_flips >= 0) & (low_flips <= layout.low_bits))
        chunk_size = max(1, TILE_ROWS // len(masks))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                query_idx = np.arange(start, min(start + chunk_size, len(batch)))
                probes = batch.take(np.repeat(query_idx, len(masks)))
                probe_masks = np.tile(masks, len(query_idx))
                updates = {
                    "cell": probes["cell"].to_numpy() ^ probe_masks,
                    "flips": low_flips[probe_masks],
                }
                yield dict(zip(probes.column_names, probes.columns)) | updates

    schema = "code binary, bound int, segment int, cell bigint, low bigint, flips int"
    return map_batches(segments, expand_probes, schema)


def _search_cell(
    probes: pa.Table, entries: pa.Table, layout: _SegmentLayout, k: int
) -> Iterator[np.ndarray]:
    """Yield (probe index, row index, distance) arrays of each probe's top k within its bound."""
    if not len(probes) or not len(entries):
        return
    query_codes, row_codes = (
        flatten_bytes(table["code"].combine_chunks())[0].reshape(-1, layout.code_bytes)
        for table in (probes, entries)
    )
    lows, flips, bounds = (
        probes[name].to_numpy() for name in ("low", "flips", "bound")
    )
    ids = entries["vec_id"].to_numpy()
    bucket_order = np.argsort(entries["low"].to_numpy())
    sizes = np.bincount(entries["low"].to_numpy(), minlength=1 << layout.low_bits)
    starts = np.cumsum(sizes) - sizes
    for num_flips in np.unique(flips):
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(sizes))) == num_flips)
        probe_group = np.flatnonzero(flips == num_flips)
        chunk_size = max(1, CANDIDATES_PER_BATCH // max(len(masks), len(entries)))
        for chunk in np.split(
            probe_group, range(chunk_size, len(probe_group), chunk_size)
        ):
            buckets = lows[chunk, None] ^ masks
            probe_idx = np.repeat(chunk, sizes[buckets].sum(axis=1))
            row_idx = bucket_order[
                concat_ranges(starts[buckets.ravel()], sizes[buckets.ravel()])
            ]
            popcounts = np.bitwise_count(query_codes[probe_idx] ^ row_codes[row_idx])
            distance = popcounts.sum(axis=1, dtype=np.int64)
            hits = np.stack([probe_idx, row_idx, distance])[
                :, distance <= bounds[probe_idx]
            ]
            hits = hits[:, np.lexsort((ids[hits[1]], hits[2], hits[0]))]
            yield hits[
                :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k
            ]


def _top_k_per_code(rows: DataFrame, k: int, *order_by: str) -> DataFrame:
    """Return the top k distinct rows per code. Spark applies a per-task limit before the window."""
    rank = row_number().over(Window.partitionBy("code").orderBy(*order_by))
    return rows.distinct().withColumn("rank", rank).filter(col("rank") <= k)
