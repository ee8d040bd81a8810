"""Test the generic operators against brute-force results on small random inputs with many ties."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from lapstrata.frames import create_report_df
from lapstrata.operators import graph, ordered
from lapstrata.operators.changes import diff, build_scd2_history
from lapstrata.operators.inversions import MAX_SMALL_GROUP_ROWS, with_inversion_counts
from lapstrata.operators.joins import lookup_join, member_pairs
from lapstrata.operators.latest import earliest_rows, latest_rows
from tests.support import collect_sorted, settings

EXTREME_INTS = [-(2**31), -1025, -33, -32, -1, 0, 31, 32, 1023, 1024, 2**31 - 1]


def test_latest_and_earliest_rows_return_whole_records_including_nulls(spark):
    rows = [(1, "a", 5, 1), (1, None, 6, 2), (1, None, 6, 2), (2, "b", None, 1)]
    df = create_report_df(spark, rows, "id int, name string, size int, stamp int")
    assert collect_sorted(latest_rows(df, ["id"], "stamp")) == [rows[1], rows[3]]
    assert collect_sorted(earliest_rows(df, ["id"], "stamp")) == [rows[0], rows[3]]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = create_report_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id int, name string"
    )
    lookup_df = create_report_df(
        spark, [(1, 10), (3, 30), (None, 0)], "id int, size int"
    )
    assert collect_sorted(lookup_join(df, lookup_df, ["id"], how)) == collect_sorted(
        df.join(lookup_df, "id", how)
    )


def test_diff_is_null_safe_and_counts_null_key_rows(spark):
    schema = "id int, a string, b int"
    before = [(1, None, 1), (2, "", 1), (3, "x", 1), (None, "k", 1), (None, "k", 1)]
    after = [(1, None, 1), (2, None, 2), (4, None, None), (None, "k", 1)]
    snapshots = (create_report_df(spark, rows, schema) for rows in (before, after))
    assert collect_sorted(
        diff(*snapshots, ["id"], ["a", "b"]), "id", "change_type", "changed_columns"
    ) == [
        (None, "delete", None),
        (2, "update", "a,b"),
        (3, "delete", None),
        (4, "insert", None),
    ]


def test_scd2_opens_new_period_when_values_revert(spark):
    rows = [(1, None, 1), (1, None, 2), (1, "b", 4), (1, "b", 4), (1, None, 5)]
    df = create_report_df(spark, rows, "id int, name string, stamp int")
    history_df = build_scd2_history(df, ["id"], "stamp")
    assert collect_sorted(history_df) == [
        (1, 1, None, 1, 4),
        (1, 2, "b", 4, 5),
        (1, 3, None, 5, None),
    ]


@pytest.mark.parametrize(
    "slice_by", [None, "turn DIV 7", "if(team = 0, turn DIV 3, NULL)"]
)
def test_running_aggregates_are_independent_of_subpartitioning(spark, slice_by):
    rng = random.Random(1)
    rows = [
        (rng.randrange(3), turn, rng.choice([None, -4, 0, 9, 20]))
        for turn in range(-40, 60)
    ]
    expected = []
    for team, turn, value in rows:
        preceding = [v for t, n, v in rows if t == team and n < turn and v is not None]
        min_max = min(preceding, default=None), max(preceding, default=None)
        expected.append((team, turn, value, sum(preceding), *min_max))

    df = create_report_df(spark, rows, "team int, turn int, value int")
    aggregates = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "high": ("max", "value"),
    }
    running_df = ordered.with_preceding_aggregates(
        df, ["team"], ["turn"], slice_by, **aggregates
    )
    assert collect_sorted(running_df) == sorted(expected)


@pytest.mark.parametrize("crowded", [None, "race IN (0, 2)"])
def test_following_sum_excludes_ties(spark, crowded):
    rng = random.Random(2)
    rows = [
        (rng.randrange(3), rng.choice(EXTREME_INTS), rng.randrange(9))
        for _ in range(90)
    ]
    expected = [
        (race, place, value, sum(v for r, p, v in rows if r == race and p > place))
        for race, place, value in rows
    ]
    df = create_report_df(spark, rows, "race int, place bigint, value int")
    totals_df = ordered.with_following_sum(
        df, "race", "place", "value", "behind", crowded
    )
    assert collect_sorted(totals_df) == sorted(expected)


def test_hot_id_condition_covers_all_hot_ids_even_above_limit(spark, monkeypatch):
    df = create_report_df(
        spark, zip([1] * 5 + [2] * 4 + [3] * 3 + [4] + [None] * 9), "id int"
    )
    assert ordered.hot_id_condition(df, "id") is None
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 3)
    monkeypatch.setattr(ordered, "MAX_CROWDED_IDS", 3)
    assert ordered.hot_id_condition(df, "id") == "id IN (1, 2, 3)"
    monkeypatch.setattr(ordered, "MAX_CROWDED_IDS", 2)
    assert ordered.hot_id_condition(df, "id") == "true"


def test_tied_scores_share_a_rank_and_leave_a_gap(spark):
    rng = random.Random(3)
    rows = [
        (rng.randrange(2), rng.randrange(-1, 3), rng.randrange(2)) for _ in range(40)
    ]
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[1:] > row[1:] for other in rows))
        for row in rows
    ]
    df = create_report_df(spark, rows, "race int, points int, wins int")
    assert collect_sorted(
        ordered.with_standing(df, ["race"], ["points", "wins"])
    ) == sorted(expected)


@pytest.mark.parametrize(
    "sizes", [(1, 2, 20, MAX_SMALL_GROUP_ROWS), (5, MAX_SMALL_GROUP_ROWS + 1, 300)]
)
def test_inversion_counts_match_brute_force(spark, sizes):
    rng = random.Random(4)
    places = [*EXTREME_INTS, *range(25, 70), *rng.sample(range(-(2**31), 2**31), 20)]
    groups = [group for group, size in enumerate(sizes) for _ in range(size)]
    rows = [(car, group, *rng.choices(places, k=2)) for car, group in enumerate(groups)]
    gained, lost = Counter(), Counter()
    for (car, group, old, new), (
        other_car,
        other_group,
        other_old,
        other_new,
    ) in permutations(rows, 2):
        if group == other_group and old > other_old and new < other_new:
            gained[car] += 1
            lost[other_car] += 1

    df = create_report_df(spark, rows, "car int, lap int, was int, now int")
    inversions_df = with_inversion_counts(df, ["lap"], "was", "now")
    totals_df = inversions_df.groupBy("car").agg(F.sum("gained"), F.sum("lost"))
    assert collect_sorted(totals_df) == [
        (car, gained[car], lost[car]) for car in sorted(gained | lost)
    ]


def test_member_pairs_emits_each_pair_once_across_blocks(spark):
    teams = {1: range(23), 2: range(20, 22), 3: [99]}
    rows = [(team, car) for team, cars in teams.items() for car in cars]
    pairs_df = member_pairs(
        create_report_df(spark, rows, "team int, car int"), ["team"], "car", 4
    )
    expected = (pair for cars in teams.values() for pair in combinations(cars, 2))
    assert collect_sorted(pairs_df, "a.car", "b.car") == sorted(expected)


def generate_memberships():
    """Return an origin node and (team, car) memberships with randomly ordered car IDs.

    The graph has a long chain, random groups of up to five nodes and one large group.
    """
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 200)
    groups = [ids[n : n + 2] for n in range(15)]
    groups += [rng.choices(ids[15:160], k=rng.randint(1, 5)) for _ in range(40)]
    groups.append([ids[15], *ids[150:]])
    return ids[0], [(team, car) for team, cars in enumerate(groups) for car in cars]


def build_adjacency(memberships):
    adjacency = defaultdict(set)
    for (team, car), (other_team, other_car) in permutations(memberships, 2):
        if team == other_team and car != other_car:
            adjacency[car].add(other_car)
    return adjacency


def reference_shortest_paths(adjacency, origin):
    paths, frontier, hops = {origin: (0, None)}, {origin}, 0
    while frontier:
        hops += 1
        next_frontier = {
            car for node in frontier for car in adjacency[node]
        } - paths.keys()
        paths |= {car: (hops, min(adjacency[car] & frontier)) for car in next_frontier}
        frontier = next_frontier
    return paths


@pytest.mark.parametrize("links_per_chunk", [7, 10_000])
def test_connected_components_are_independent_of_chunk_size(
    spark, monkeypatch, links_per_chunk
):
    _, memberships = generate_memberships()
    adjacency = build_adjacency(memberships)
    expected = {
        tuple(sorted(reference_shortest_paths(adjacency, car)))
        for car in list(adjacency)
    }

    monkeypatch.setattr(graph, "BATCHES_PER_CHUNK", 1)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_chunk}
    ):
        df = create_report_df(spark, memberships, "team int, car bigint")
        components_df = graph.connected_components(df, ["team"], "car")
    members_df = components_df.groupBy("component").agg(sort_array(collect_list("car")))
    assert {tuple(cars) for _, cars in members_df.collect()} == expected


def test_hop_distances_match_breadth_first_search(spark):
    origin, memberships = generate_memberships()
    expected = reference_shortest_paths(build_adjacency(memberships), origin)
    assert max(hops for hops, _ in expected.values()) > 2 * graph.HOPS_PER_PRUNING

    df = create_report_df(spark, memberships, "team int, car bigint")
    origins_df = create_report_df(spark, [(origin,)], "car bigint")
    paths_df = graph.hop_distances(df, ["team"], "car", origins_df)
    assert collect_sorted(paths_df) == [
        (car, *path) for car, path in sorted(expected.items())
    ]
