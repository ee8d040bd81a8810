"""Test that large CSV inputs are parsed in parallel, using only their own table's schema."""

from lapstrata.plans.bronze import ingest_csv
from lapstrata.sources import csv_files
from lapstrata.sources.control import archive_control, club_control
from lapstrata.sources.csv_files import FolderSource
from lapstrata.sources.csv_records import read_csv
from tests.support import day, collect_sorted


def test_large_table_is_parsed_without_other_tables_columns(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "BULKY_BYTES", 500, raising=False)
    (source_dir := tmp_path / "in").mkdir()
    laps = [f"1,2,{lap}" for lap in range(100)]
    (source_dir / "lap_times.csv").write_text(
        "\n".join(["raceId,driverId,lap", *laps, "1,2"])
    )
    (source_dir / "status.csv").write_text('statusId,status\n1,"Out, lapped"\n2,\n')
    specs = [archive_control()[name] for name in ("lap_times", "status")]
    ingest_csv(lake, specs, FolderSource(lake.spark, str(source_dir), day(1)))

    laps_df, status_df = (
        lake.table(f"bronze.{spec.table_name}").read() for spec in specs
    )
    assert collect_sorted(laps_df, "raceId", "driverId", "lap") == [
        (1, 2, lap) for lap in range(100)
    ]
    assert collect_sorted(status_df, "statusId", "status") == [
        (1, "Out, lapped"),
        (2, None),
    ]
    bad_lines_df = lake.table("quarantine.bad_lines").read()
    assert collect_sorted(bad_lines_df, "line_no", "reason") == [(102, "cell_count")]
    assert "statusId" not in lake.spark.read.parquet(*laps_df.inputFiles()).columns


def test_large_batch_is_parsed_across_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 500_000)
    spec = club_control()["qualifying"]
    text = "\n".join(
        [",".join(spec.headers), *(f"{n},1,1,1,1,1,,," for n in range(15_000))]
    )
    (tmp_path / spec.file_name).mkdir()
    for part in range(8):
        (tmp_path / spec.file_name / f"{part}.csv").write_text(text)
    df = read_csv(FolderSource(spark, str(tmp_path), day(1)), spec)
    partition_sizes = dict(
        collect_sorted(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )
    assert sum(partition_sizes.values()) == 120_000
    assert max(partition_sizes.values()) <= 75_000
