"""Generate small random exports covering the edge cases that the loads must handle.

All values are synthetic, and much of the text is deliberately malformed. IDs are drawn from
small ranges so that duplicates, ties and conflicts are common.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from lapstrata.sources.control import TableSpec, club_control, series_control

Row = dict[str, Any]

DELIVERIES = [
    datetime(2019, 10, 6, 2, 15),
    datetime(2021, 6, 1, 0, 0, 0, 500),
    datetime(2022, 1, 1),
    datetime(2022, 1, 1, 0, 0, 0, 1),
    datetime(2023, 3, 26, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59),
]
LARGEST_INT = 2**31 - 1

_TEXTS = [
    "",
    "\\N",
    " \\n ",
    "Ana",
    "ana ",
    "Zoé",
    "Zoé",
    'a "b", c',
    "back\\",
    "🏁",
    "x" * 300,
]
_PLACES = [
    "1",
    "1",
    "1",
    "01",
    " 1",
    "1 ",
    "2",
    "2",
    "3",
    "4",
    "0",
    "1.0",
    "+1",
    "1\n",
    "١",
    "\\N",
]
_NUMBERS = [
    "0",
    "7",
    " 0042 ",
    "180000",
    str(LARGEST_INT),
    str(2**31),
    "-3",
    "1e3",
    "\\N",
    "",
]
_DURATIONS = [
    "1:30.013",
    "1:29.999",
    "01:31.000",
    "59.001",
    "1:02:03.004",
    "0:00.000",
    "1:5.000",
]
_CHOICES: dict[str, Sequence] = {
    "race_id": range(-1, 15),
    "driver_id": [*range(-1, 11), 2**63 - 1],
    "constructor_id": range(1, 6),
    "circuit_id": range(1, 5),
    "status_id": range(1, 5),
    "series_id": [1, 1, 1, 2],
    "season": [2020, 2021, 2022],
    "round_no": [1, 2, 3],
    "lap": range(0, 6),
    "stop_no": [1, 2],
    "grid": range(0, 8),
    "place": _PLACES,
    "place_order": [-1, 1, 1, 2, 3, 4, 5, LARGEST_INT],
    "track_place": [-40, 1, 2, 2, 3, 4, 5, 6, 70, LARGEST_INT],
    "points": [-1, 0, 0, 1, 5, LARGEST_INT],
    "laps": [0, 3, 5, 6, LARGEST_INT],
    "lap_ms": [-5, 0, *[90_000] * 6, *range(89_990, 90_010), LARGEST_INT],
    "duration_ms": [-1, 0, 21_000, 21_001, 25_000, LARGEST_INT],
    "total_ms": _NUMBERS,
    "fastest_lap": _NUMBERS,
    "time_text": [*_DURATIONS, "+1.430", "+1:02.500", "+ 1.430", "+1 Lap", "\\N"],
    **dict.fromkeys(("fastest_lap_time", "q1", "q2", "q3"), [*_DURATIONS, "\\N"]),
    "crossed_at": [
        timestamp + timedelta(seconds=offset)
        for timestamp in DELIVERIES[1:3]
        for offset in (-0.001, 0, 90, 299.999, 300, 900, 1500.001)
    ],
    "int": [-1, 0, 44],
    "double": [-37.8497, 0.0, 144.968],
    "date": [date(2020, 2, 29), date(2021, 5, 9), date(1999, 12, 31)],
    "string": _TEXTS,
}
_BAD_CELLS = [
    "1.5",
    " 1",
    "+1",
    "n/a",
    str(2**63),
    "2021-02-30",
    'a"b',
    '"a"b',
    '"open',
    '"a\nb"',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every exported table. Only pit stops have key conflicts in a delivery."""
    rng = random.Random(seed)
    race_ids = _CHOICES["race_id"]
    driver_ids = _CHOICES["driver_id"]
    keys_by_table = {
        "circuits": [(1,), (2,), (3,), (9,)],
        "constructors": [(1,), (2,), (3,), (4,)],
        "drivers": [(driver_id,) for driver_id in (*driver_ids[2:], 99)],
        "statuses": [(1,), (2,), (3,)],
        "races": [(race_id,) for race_id in race_ids[:-1]],
        "results": [(result_id,) for result_id in range(130)],
        "sprint_results": [(result_id,) for result_id in range(25)],
        "qualifying": {
            (
                rng.randrange(40),
                rng.choice(race_ids),
                rng.choice(driver_ids),
                rng.choice((1, 2)),
            )
            for _ in range(90)
        },
        "lap_times": [
            (race_id, driver_id, lap)
            for race_id in race_ids[:7]
            for driver_id in rng.sample(driver_ids, 7)
            for lap in _CHOICES["lap"]
            if rng.random() < 0.92
        ],
    }
    specs = series_control()
    tables = {
        name: _generate_delivered_rows(rng, specs[name], sorted(keys))
        for name, keys in keys_by_table.items()
    }
    tables["pit_stops"] = _generate_pit_stops(rng, specs["pit_stops"])
    tables["source_files"] = _generate_uploads(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_row(rng: random.Random, spec: TableSpec) -> Row:
    return {
        column.name: rng.choice(
            _CHOICES.get(column.name) or _CHOICES.get(column.type, range(30))
        )
        for column in spec.columns
        if rng.random() > 0.07
    }


def _generate_delivered_rows(
    rng: random.Random, spec: TableSpec, keys: Iterable[tuple]
) -> list[Row]:
    rows = []
    for key in keys:
        payload = _generate_row(rng, spec)
        for delivered_at in rng.sample(DELIVERIES, rng.choice((1, 1, 2, 4))):
            if rng.random() < 0.6:
                payload = _generate_row(rng, spec)
            row = {
                **payload,
                **dict(zip(spec.primary_key, key)),
                "delivered_at": delivered_at,
            }
            rows += [row] * rng.choice((1, 1, 1, 3))
    return rows


def _generate_pit_stops(rng: random.Random, spec: TableSpec) -> list[Row]:
    rows = []
    for _ in range(90):
        stop = {**_generate_row(rng, spec), "race_id": rng.randrange(5)}
        for delivered_at in rng.choices(DELIVERIES, k=rng.choice((1, 2, 5))):
            duration = rng.choice(
                [stop.get("duration_ms"), *_CHOICES["duration_ms"][1:3], None]
            )
            rows.append({**stop, "duration_ms": duration, "delivered_at": delivered_at})
    return rows


def _generate_uploads(rng: random.Random) -> list[Row]:
    files = [("notes.txt", "a,b\n1,2"), ("Results.csv", ""), ("results.csv", None)]
    files += [
        ("drivers.csv", text) for text in ("", "\ndriverId", '"driverId', "driverId")
    ]
    for spec in club_control().values():
        files += [(spec.file_name, _generate_csv_text(rng, spec)) for _ in range(12)]
    files += rng.sample(files, 6)
    return [
        {
            "file_id": n,
            "file_name": name,
            "csv_text": text,
            "delivered_at": rng.choice(DELIVERIES),
        }
        for n, (name, text) in enumerate(files)
    ]


def _generate_csv_text(rng: random.Random, spec: TableSpec) -> str:
    headers = _maybe_inject_fault(
        rng,
        0.4,
        spec.headers,
        lambda names: rng.sample(names, len(names)),
        lambda names: ["note", *names, "note"],
        lambda names: names[1:],
        lambda names: [*names, names[0]],
    )
    lines = [",".join(f'"{name}"' if rng.random() < 0.1 else name for name in headers)]
    for _ in range(rng.randrange(12)):
        row = {
            **_generate_row(rng, spec),
            **_generate_numeric_strings(rng),
            spec.primary_key[0]: _generate_csv_key(rng),
        }
        values_by_header = {
            column.header: row.get(column.name) for column in spec.columns
        }
        cells = _maybe_inject_fault(
            rng,
            0.3,
            [_format_cell(rng, values_by_header.get(name)) for name in headers],
            lambda cells: [],
            lambda cells: cells[:-1],
            lambda cells: [*cells, "1"],
            *[lambda cells: _with_bad_cell(rng, cells)] * 4,
        )
        lines += [",".join(cells)] * rng.choice((1, 1, 1, 2))
    line_ending = rng.choice(("\n", "\r\n"))
    return line_ending.join(lines) + rng.choice((line_ending, ""))


def _generate_csv_key(rng: random.Random) -> int | None:
    return rng.choice([None, *range(25)])


def _generate_numeric_strings(rng: random.Random) -> Row:
    names = ("place", "total_ms", "fastest_lap")
    return {name: rng.choice(("1", "01", "2", None)) for name in names}


def _format_cell(rng: random.Random, value: Any) -> str:
    if value is None:
        return rng.choice(("", "\\N", '""', '"\\N"'))
    text = str(value)
    if '"' in text or "," in text or rng.random() < 0.3:
        return '"' + text.replace('"', '""') + '"'
    return text


def _with_bad_cell(rng: random.Random, cells: list[str]) -> list[str]:
    index = rng.randrange(len(cells))
    return [*cells[:index], rng.choice(_BAD_CELLS), *cells[index + 1 :]]


def _maybe_inject_fault(
    rng: random.Random, probability: float, items: list, *faults: Callable
) -> list:
    return rng.choice(faults)(items) if rng.random() < probability else items
