"""Utilities for shuffling large numbers of small fixed-size records.

The overhead of one Spark row per suffix or fingerprint would far exceed its payload, so records
that a task sends to the same ``address`` are packed into a single row, called a packet.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, pmod

from lapstrata.llm.arrays import (
    binary_array,
    find_sorted,
    flatten_bytes,
    first_occurrence_mask,
)
from lapstrata.llm.hashing import mix64
from lapstrata.llm.tasks import Columns, arrow_schema, map_texts, shuffle_partitions

PACKET_SCHEMA = "address bigint, records binary"
BUCKET_BYTES = 24 << 20

HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1 << 16

# Keep the fields that vary least within a packet adjacent to improve compression.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "i8"), ("place", "i4"), ("repeated", "?"), ("owner", "i8")]
)
_POSITION_DTYPE = np.dtype([("place", "i4"), ("owner", "i8")])

# Maps a batch of rows to parallel arrays of unsigned keys, bucket hashes, owner ids and positions.
OccurrenceExtractor = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def pack(addresses: np.ndarray, records: np.ndarray) -> Columns:
    """Pack records into one packet per address, as columns matching ``PACKET_SCHEMA``."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order]
    starts = np.flatnonzero(first_occurrence_mask(addresses))
    packed = binary_array(records.take(order), np.append(starts, len(order)))
    return {"address": addresses[starts], "records": packed}


def unpack(packets: pa.Array, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(packets)[0].view(dtype)


def map_by_address(
    packets: DataFrame,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], Columns],
    columns: str = PACKET_SCHEMA,
    buckets: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each address and all of its records. Record order is not guaranteed.

    If the addresses are bucket ids, pass their count as ``buckets`` to run one task per bucket.
    """
    schema = arrow_schema(columns)

    def process_group(group: pa.Table) -> pa.Table:
        records = unpack(group["records"].combine_chunks(), dtype)
        return pa.Table.from_pydict(func(group["address"][0].as_py(), records), schema)

    if buckets is None:
        return packets.groupBy("address").applyInArrow(process_group, columns)
    partitioned = packets.withColumn("task", pmod("address", lit(buckets)).cast("int"))
    partitioned = partitioned.repartitionById(buckets, "task")
    return partitioned.groupBy("task", "address").applyInArrow(process_group, columns)


def bucket_count(spark: SparkSession, records: int, dtype: np.dtype) -> int:
    """Return a bucket count that uses the whole cluster and fits each bucket into one task."""
    return max(
        shuffle_partitions(spark), math.ceil(records * dtype.itemsize / BUCKET_BYTES)
    )


def repeated_places(
    rows: DataFrame, extract_occurrences: OccurrenceExtractor, expected_records: int
) -> DataFrame:
    """Return each ``owner`` with the positions of its duplicate keys (``places``, packed int32).

    Known duplicates need not be co-located by key. This covers duplicates within a batch and hot
    keys found by sampling the rows, so no single key can skew a bucket. Sampling only affects load
    balancing, not the result. Row order must be deterministic across task attempts, so that a
    retry sends each record to the same bucket.
    """
    spark = rows.sparkSession
    buckets = bucket_count(spark, expected_records, _OCCURRENCE_DTYPE)
    sampled_keys = map_texts(
        rows.sample(HOT_KEY_SAMPLE, seed=0),
        lambda batch: {"key": extract_occurrences(batch)[0].view(np.int64)},
        "key bigint",
    )
    key_counts = (
        sampled_keys.groupBy("key").count().filter("count > 1").orderBy(desc("count"))
    )
    hot_keys = key_counts.limit(MAX_HOT_KEYS).toArrow()["key"].to_numpy()
    hot_keys_broadcast = spark.sparkContext.broadcast(np.sort(hot_keys))

    def partition_occurrences(batch: pa.RecordBatch) -> Columns:
        keys, bucket_hashes, owners, positions = extract_occurrences(batch)
        records = np.zeros(len(keys), _OCCURRENCE_DTYPE)
        records["key"], records["owner"], records["place"] = (
            keys.view(np.int64),
            owners,
            positions,
        )
        order, is_first, is_unique = _sort_by_key(records)
        is_hot, _ = find_sorted(hot_keys_broadcast.value, records["key"][order])
        records["repeated"][order] = is_hot | ~is_unique
        known_duplicates = order[is_hot | ~is_first]
        addresses = bucket_hashes % buckets
        addresses[known_duplicates] = (
            mix64(owners[known_duplicates].view(np.uint64)) % buckets
        )
        return pack(addresses.astype(np.min_scalar_type(buckets)), records)

    def find_duplicates(_: int, records: np.ndarray) -> Columns:
        order, _, is_unique = _sort_by_key(records)
        is_repeated = records["repeated"].copy()
        is_repeated[order[~is_unique]] = True
        duplicates = np.empty(is_repeated.sum(), _POSITION_DTYPE)
        duplicates["place"], duplicates["owner"] = (
            records["place"][is_repeated],
            records["owner"][is_repeated],
        )
        return pack(mix64(duplicates["owner"].view(np.uint64)) % buckets, duplicates)

    def group_by_owner(_: int, duplicates: np.ndarray) -> Columns:
        return pack(duplicates["owner"].copy(), duplicates["place"].copy())

    packets = map_by_address(
        map_texts(rows, partition_occurrences, PACKET_SCHEMA),
        _OCCURRENCE_DTYPE,
        find_duplicates,
        buckets=buckets,
    )
    return map_by_address(
        packets, _POSITION_DTYPE, group_by_owner, buckets=buckets
    ).toDF("owner", "places")


def _sort_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key sort order, plus first-occurrence and unique-key masks in that order."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    is_first = first_occurrence_mask(keys[order])
    return order, is_first, is_first & np.roll(is_first, -1)
