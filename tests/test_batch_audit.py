"""Tests for the batch audit, which shuffles input rows only once unless their key is skewed."""

import random
from collections import Counter

import pytest

from lapstrata.frames import create_report_df
from lapstrata.operators import ordered
from lapstrata.quality import audits
from tests.support import day, executed_plan, collect_sorted, sorted_rows

KEY = ["race", "stop"]
SCHEMA = "race int, stop int, note string, remark string, delivered_at timestamp_ntz"


def odd_rows():
    """Generate synthetic rows with nulls in every column, duplicates and near-identical strings."""
    rng = random.Random(5)
    texts = [None, "", "a", "a "]
    column_choices = (
        [None, *range(12)],
        [None, 1, 2],
        texts,
        texts,
        [None, day(1), day(2), day(3)],
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(300)]
    return rows + rows[:40]


def reference_audit(rows):
    report, seen_keys = [], set()
    for (delivered_at,) in sorted_rows({row[-1:] for row in rows}):
        batch = [row for row in rows if row[-1] == delivered_at]
        variants_per_key = Counter(row[:2] for row in set(batch) if None not in row[:2])
        new_keys = variants_per_key.keys() - seen_keys if delivered_at else set()
        seen_keys |= new_keys
        duplicate_count = len(batch) - len(set(batch))
        null_key_count = sum(None in row[:2] for row in batch)
        conflict_count = sum(count > 1 for count in variants_per_key.values())
        report.append(
            (
                delivered_at,
                len(batch),
                duplicate_count,
                null_key_count,
                len(variants_per_key),
                conflict_count,
                len(new_keys),
            )
        )
    return report


def test_rows_are_shuffled_and_sorted_once(spark):
    plan = executed_plan(
        audits.audit_batches(create_report_df(spark, odd_rows(), SCHEMA), KEY)
    )
    assert plan.count("Exchange hashpartitioning(race") == plan.count("Sort [") == 1
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_audit_matches_reference(spark, rows):
    audit_df = audits.audit_batches(create_report_df(spark, rows, SCHEMA), KEY)
    assert collect_sorted(audit_df) == reference_audit(rows)


@pytest.mark.parametrize("hot_key", [(1, 1), (None, None)])
def test_hot_key_is_not_sorted_in_single_task(spark, monkeypatch, hot_key):
    sorted_group_sizes = []
    count_by_sorting = audits._count_by_sorting

    def spy_count_by_sorting(df, key):
        sorted_group_sizes.extend(
            row["count"] for row in df.groupBy(*key).count().collect()
        )
        return count_by_sorting(df, key)

    monkeypatch.setattr(ordered, "CROWDED_ROWS", 100)
    monkeypatch.setattr(audits, "_count_by_sorting", spy_count_by_sorting)
    rows = odd_rows() + [
        (*hot_key, str(n % 150), None, day(2 + n % 2)) for n in range(200)
    ]
    audit_df = audits.audit_batches(create_report_df(spark, rows, SCHEMA), KEY)
    assert collect_sorted(audit_df) == reference_audit(rows)
    assert max(sorted_group_sizes) < 100


def test_signed_zeros_and_repeated_nans_count_as_duplicates(spark):
    rows = [
        (1, value, day(1)) for value in (0.0, -0.0, float("nan"), float("nan"), None)
    ]
    df = create_report_df(spark, rows, "id int, lat double, delivered_at timestamp_ntz")
    assert collect_sorted(audits.audit_batches(df, ["id"])) == [
        (day(1), 5, 2, 0, 1, 1, 1)
    ]
    assert collect_sorted(audits.audit_batches(df, ["lat", "id"])) == [
        (day(1), 5, 2, 1, 2, 0, 2)
    ]
