"""Test multi-index search against brute-force pairwise Hamming distances."""

import random

import pytest
from pyspark.sql.functions import col, lit

from lapstrata.frames import create_report_df
from lapstrata.llm import hamming
from lapstrata.llm.hamming import find_nearest_codes, sign_code
from tests.support import collect_sorted, sorted_rows


def search(spark, queries, rows, k):
    extra_columns = {name: lit(0) for name in ("rank", "distance", "cell", "best")}
    queries = create_report_df(
        spark, queries, "query_id bigint, code binary"
    ).withColumns(extra_columns)
    rows = create_report_df(spark, rows, "vec_id bigint, code binary").withColumns(
        extra_columns
    )
    return collect_sorted(find_nearest_codes(queries, rows, k))


def brute_force_nearest(queries, rows, k):
    def parse_codes(pairs):
        non_null = (pair for pair in pairs if None not in pair)
        return {
            (row_id, int.from_bytes(code.ljust(32, b"\0"))) for row_id, code in non_null
        }

    expected, rows = [], parse_codes(rows)
    for query_id, query in parse_codes(queries):
        nearest = sorted(((query ^ code).bit_count(), vec_id) for vec_id, code in rows)[
            :k
        ]
        expected += [
            (query_id, rank, *reversed(neighbour))
            for rank, neighbour in enumerate(nearest, 1)
        ]
    return sorted_rows(expected)


@pytest.mark.parametrize("code_bytes, count", [(8, 7000), (2, 300), (13, 100)])
def test_matches_brute_force_with_skewed_codes_and_edge_cases(
    spark, monkeypatch, code_bytes, count
):
    monkeypatch.setattr(hamming, "TILE_ROWS", count // 10)
    rng = random.Random(count)
    hot_code = rng.randbytes(code_bytes)
    rows = [
        (n, hot_code if n % 3 == 0 else rng.randbytes(code_bytes)) for n in range(count)
    ]
    rows += [rows[1], (None, hot_code), (-1, None), (-2, b"\x80"), (-3, b"")]
    queries = rows[:40] + rows[-5:]
    assert search(spark, queries, rows, 5) == brute_force_nearest(queries, rows, 5)


def test_fewer_than_k_rows_returns_all_even_at_max_distance(spark):
    result = search(spark, [(7, b"\x00")], [(1, b"\xff"), (2, b"\x01")], 10)
    assert result == [(7, 1, 2, 1), (7, 2, 1, 8)]


def test_empty_tables(spark):
    assert search(spark, [], [(1, b"a")], 3) == search(spark, [(1, b"a")], [], 3) == []


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 3.0, -0.5, 0.1], [], None]
    df = create_report_df(spark, enumerate(vectors), "id int, vector array<float>")
    codes = df.select("id", sign_code(col("vector")))
    assert collect_sorted(codes) == [(0, b"\x86\x80"), (1, None), (2, None)]
