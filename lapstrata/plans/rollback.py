"""Rollback operations: preview a restore, roll back a batch, or reload with a new primary key."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from lapstrata.errors import SchemaMismatchError
from lapstrata.frames import run_concurrently
from lapstrata.functions.stamps import INGESTED_AT, PROCESSED_AT
from lapstrata.operators.changes import diff
from lapstrata.plans.gold import build_gold, get_silver_inputs
from lapstrata.plans.marts import MARTS
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.control import Control
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table


def preview_restore(table: Table, version: int) -> DataFrame:
    """Diff a table's current rows against ``version`` by primary key, ignoring audit timestamps.

    If every commit since that version is a merge, only the keys they wrote are compared.
    """
    primary_key = list(table.head.primary_key)
    if not primary_key:
        raise SchemaMismatchError(
            f"{table.full_name} has no primary key to compare its versions by"
        )
    if table.only_merged_since(version):
        current_df = table.changed_since(version)
        restored_df = table.read(version).join(current_df, primary_key, "left_semi")
    else:
        current_df, restored_df = table.read(), table.read(version)
    compare_columns = [
        name
        for name in current_df.columns
        if name not in (*primary_key, INGESTED_AT, PROCESSED_AT)
    ]
    return diff(current_df, restored_df, primary_key, compare_columns)


def get_existing_loads(lake: Lake, control: Control) -> list[SilverLoad]:
    """Return a bronze-to-silver load for each table in the control file that exists in silver."""
    names = (table.name for table in lake.tables("silver") if table.name in control)
    return [
        SilverLoad(lake, control[name], lake.table(f"bronze.{name}")) for name in names
    ]


def roll_back_delivery(
    lake: Lake, loads: Iterable[SilverLoad], batch_ts: datetime
) -> list[Table]:
    """Roll back a batch from silver and gold, and return the tables that changed.

    Each affected silver table gets one new version, built by replaying the other batches on top
    of its last version without this batch. The batch stays in bronze but is skipped when loading
    pending batches.
    """
    loads = list(loads)
    commits = run_concurrently(
        lake.spark, lambda load: load.redo(without=[batch_ts]), loads
    )
    return _rebuild_stale_marts(
        lake, [load.table for load, committed in zip(loads, commits) if committed]
    )


def apply_primary_key_changes(lake: Lake, control: Control) -> list[Table]:
    """Rebuild silver tables from bronze if their primary key has changed in the control file.

    Each table gets one new version with the same batches, and its old versions stay readable.
    Returns the changed tables, including downstream gold tables.
    """

    def rebuild_from_bronze(table: Table) -> None:
        bronze = lake.table(f"bronze.{table.name}")
        SilverLoad(lake, control[table.name], bronze, base=0).stage(
            list(table.batches())
        ).commit()

    rekeyed_tables = [
        table
        for table in lake.tables("silver")
        if table.name in control
        and set(table.head.primary_key) != set(control[table.name].primary_key)
    ]
    run_concurrently(lake.spark, rebuild_from_bronze, rekeyed_tables)
    return _rebuild_stale_marts(lake, rekeyed_tables)


def _rebuild_stale_marts(lake: Lake, changed_tables: list[Table]) -> list[Table]:
    run_concurrently(lake.spark, Table.publish, changed_tables)
    stale_marts = [
        table.name
        for table in lake.tables("gold")
        if table.name in MARTS
        and set(changed_tables) & set(get_silver_inputs(lake, table.name).values())
    ]
    return changed_tables + build_gold(lake, stale_marts)
