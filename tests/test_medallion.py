"""End-to-end medallion pipeline tests, using synthetic CSV data that includes invalid records."""

from types import SimpleNamespace

import pytest

from lapstrata.errors import LoadError
from lapstrata.plans.queries.medallion import medallion_inferred_types
from lapstrata.tables.lake import DATABASES, Lake
from lapstrata.tables.table import Table
from tests.support import day, collect_sorted, write_exports


def collect_lake_rows(lake):
    tables = (table for database in DATABASES for table in lake.tables(database))
    return {
        table.full_name: collect_sorted(table.read().drop("processed_timestamp"))
        for table in tables
    }


def test_load_with_inferred_schema_builds_both_leaderboards(spark, tmp_path):
    drivers_header = "driverId,driverRef,code,forename,surname\n"
    results_header = "resultId,driverId,position\n"
    files = [
        (1, "drivers.csv", drivers_header + "1,rey,\\N,Ana,Rey\n2,kim,KIM,Jo,\\N"),
        (1, "drivers.csv", None),
        (
            1,
            "results.csv",
            results_header + "1,1,1\n1,1,1\n2,1,01\n3,2,\\N\n4,n/a,1\n,1,1",
        ),
        (
            1,
            "qualifying.csv",
            "qualifyId,raceId,driverId,constructorId,position\n1,1,2,1,1",
        ),
        (2, "drivers.csv", drivers_header + 'junk,a,b,c,d\n1,rey,REY,Ana,"Rey, Jr."'),
        (
            2,
            "results.csv",
            "position,driverId,resultId\r\n2,1,2\r\n1,2,3\r\n1.5,2,5\r\n",
        ),
    ]
    uploads = [
        {"file_id": n, "file_name": name, "csv_text": text, "delivered_at": day(batch)}
        for n, (batch, name, text) in enumerate(files)
    ]
    exports = write_exports(tmp_path, source_files=uploads)
    assert collect_sorted(medallion_inferred_types(spark, exports)) == [
        ("most_awarded_drivers", None, 1),
        ("most_awarded_drivers", "Ana Rey, Jr.", 2),
        ("most_pole_position_drivers", None, 1),
    ]


def test_non_numeric_id_does_not_cause_duplicate_drivers(spark, tmp_path):
    files = [
        ("drivers.csv", "driverId,forename,surname\n1,Ana,Rey\nn/a,Jo,Kim"),
        ("drivers.csv", "driverId,forename,surname\n01,Ana,Roy"),
        ("results.csv", "resultId,driverId,position\n1,1,1"),
    ]
    uploads = [
        {"file_id": n, "file_name": name, "csv_text": text, "delivered_at": day(n)}
        for n, (name, text) in enumerate(files, 1)
    ]
    leaderboards_df = medallion_inferred_types(
        spark, write_exports(tmp_path, source_files=uploads)
    )
    assert collect_sorted(leaderboards_df) == [("most_awarded_drivers", "Ana Roy", 1)]


def test_temporary_lake_rejects_hive_metastore():
    with pytest.raises(LoadError, match="in-memory"):
        Lake.temporary(
            SimpleNamespace(conf={"spark.sql.catalogImplementation": "hive"})
        )
