"""Tests for the on-disk size and round-trip correctness of stored batches."""

from lapstrata.frames import PART_COLUMN, write_parts
from lapstrata.tables.merges import merge
from tests.support import collect_sorted


def get_parquet_size(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_stored_batches_are_smaller_than_default_parquet(spark, tmp_path):
    crossed_at_expr = "timestamp_millis(90000 * id + id * id % 997) AS crossed_at"
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", crossed_at_expr, f"0 AS {PART_COLUMN}"
    )
    df.write.parquet(str(tmp_path / "plain"))
    write_parts(df, str(tmp_path / "parts"), 1)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "parts"))
    ) == collect_sorted(df)
    assert get_parquet_size(tmp_path / "parts") < 0.5 * get_parquet_size(
        tmp_path / "plain"
    )


def test_values_round_trip_with_parquet_page_skipping(spark, lake):
    df = spark.range(10_000).selectExpr(
        "id",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'Équipe ' || id END AS name",
        "if(id % 5 = 0, NULL, xxhash64(id)) AS code",
        "id % 3 = 0 AS active",
        "id / 7 AS share",
    )
    table = lake.table("silver.teams").create_like(df, ["id"])
    merge(table, df)
    for predicate in ("true", "id = 3000 OR id = 9999", "id BETWEEN 4000 AND 4200"):
        assert collect_sorted(table.read().filter(predicate)) == collect_sorted(
            df.filter(predicate)
        )
