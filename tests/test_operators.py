"""Test each operator against a brute-force implementation, with limits low enough to split skewed groups."""

import random
import statistics
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.operators import ordered
from quotelake.operators.asof import join_as_of
from quotelake.operators.components import connected_components
from quotelake.operators.frames import create_local_dataframe
from quotelake.operators.joins import anti_join_keys
from quotelake.operators.latest import latest_per_key
from quotelake.operators.median import rollup_with_median
from quotelake.operators.pruning import MAX_LISTED_DAYS, prune_by_dates
from quotelake.operators.reach import Reachability, shortest_distances_to_sink
from quotelake.operators.smoothing import with_exponential_means
from tests.building import MONDAY, find_connected_components, values


@pytest.fixture(scope="module")
def skewed_rows():
    """Generate (key, time, value) rows with about half on one hot key and long runs of null values."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + list("abcde") + [None]
    return [
        (rng.choice(keys), time, time if rng.random() < 0.03 else None)
        for time in range(600)
    ]


@pytest.mark.parametrize("max_rows", [40, 100, 1000])
def test_ordered_groups_match_sequential_reference(spark, skewed_rows, max_rows):
    groups = defaultdict(list)
    for key, time, value in skewed_rows:
        groups[key].append((time, value))
    expected = []
    for group_rows in groups.values():
        times = [None, *(time for time, _ in group_rows), None]
        for row_num, (time, _) in enumerate(group_rows, 1):
            last_non_null = [
                None,
                *(value for _, value in group_rows[:row_num] if value is not None),
            ][-1]
            expected.append(
                (
                    time,
                    times[row_num - 1],
                    times[row_num + 1],
                    last_non_null,
                    sum(times[1 : row_num + 1]),
                    row_num,
                )
            )

    df = create_local_dataframe(
        spark, skewed_rows + skewed_rows[::7], "key string, time bigint, value bigint"
    )
    result = ordered.OrderedGroups.of(df, ["key"], ["time"], max_rows=max_rows).add(
        before=ordered.previous(F.col("time")),
        after=ordered.lead_value(F.col("time")),
        known=ordered.forward_fill(F.col("value")),
        total=ordered.running_sum(F.col("time")),
        place=ordered.group_row_number(),
    )
    assert values(result.rows().drop("key", "value")) == sorted(expected)


def test_only_skewed_groups_are_split_and_slice_size_is_bounded(spark, skewed_rows):
    df = create_local_dataframe(
        spark, skewed_rows, "key string, time bigint, value bigint"
    )
    sizes = (
        ordered.OrderedGroups.of(df, ["key"], ["time"], max_rows=100)
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert set(values(sizes, "key")) == {"hot"}
    assert max(values(sizes, "count")) <= 120


@pytest.mark.parametrize("max_rows", [30, 1000])
def test_as_of_join_matches_latest_update_at_or_before_probe_time(spark, max_rows):
    rng = random.Random(5)
    probes, updates = (
        [(rng.choice("aaab" + unmatched_key), rng.randrange(30), i) for i in range(120)]
        for unmatched_key in "cd"
    )
    expected = []
    for probe_key, probe_time, probe_id in probes:
        matches = [
            (time, update_id)
            for key, time, update_id in updates
            if key == probe_key and time <= probe_time
        ]
        expected += [(probe_id, max(matches)[1])] if matches else []

    joined = join_as_of(
        create_local_dataframe(
            spark, probes, "key string, asked bigint, probe_id bigint"
        ),
        create_local_dataframe(
            spark, updates, "key string, time bigint, update_id bigint"
        ),
        ["key"],
        ("asked", "probe_id"),
        ("time", "update_id"),
        max_rows,
    )
    assert values(joined, "probe_id", "update_id") == expected


@pytest.mark.parametrize("size_bound", [None, 1000])
def test_medians_are_exact_at_every_rollup_level(spark, size_bound):
    rng = random.Random(7)
    groups = {
        "spread": [rng.gauss(0, 0.02) for _ in range(301)],
        "ties": [0.0] * 50 + [0.5] * 50,
        "far apart": [-0.9, 1e12],
        "single": [3.0],
    }
    df = create_local_dataframe(
        spark,
        ((key, value) for key in groups for value in groups[key]),
        "key string, value double",
    )
    groups["all"] = [
        value for group_values in groups.values() for value in group_values
    ]

    def expand_rollup_levels(df):
        return df.withColumn("key", F.explode(F.array("key", F.lit("all"))))

    result = rollup_with_median(
        df, ["key"], expand_rollup_levels, "value", {"rows": F.lit(1)}, size_bound
    )
    expected = sorted(
        (key, len(group_values), statistics.median(group_values))
        for key, group_values in groups.items()
    )
    assert values(result, "key", "rows", "median") == expected


def test_exponential_means_match_pandas_ewm_on_long_series(spark):
    rng = random.Random(11)
    series = pd.Series([rng.uniform(1, 100) for _ in range(3000)])
    df = create_local_dataframe(
        spark,
        (("a", *point) for point in series.items()),
        "key string, time bigint, value double",
    )
    alphas = {"slow": 0.01, "fast": 0.7}
    ema_specs = {name: (F.col("value"), alpha) for name, alpha in alphas.items()}
    result = (
        with_exponential_means(df, "key", "time", ema_specs).orderBy("time").toPandas()
    )
    for name, alpha in alphas.items():
        assert list(result[name]) == pytest.approx(
            list(series.ewm(alpha=alpha, adjust=False).mean()), rel=1e-11
        )


def test_reachability_handles_long_paths_branches_and_cycles(spark):
    cycle_with_shortcut = [(node, (node + 1) % 150) for node in range(150)] + [
        (0, 140),
        (500, 0),
    ]
    edges = create_local_dataframe(
        spark, cycle_with_shortcut, "source bigint, target bigint"
    )
    seeds = create_local_dataframe(
        spark, [("ring", 0), ("alone", 999)], "origin string, node bigint"
    )
    assert values(Reachability(edges).from_seeds(seeds)) == [
        ("alone", 999),
        *(("ring", node) for node in range(150)),
    ]


def test_shortest_distances_handle_shortcuts_and_cycles(spark):
    path_with_shortcut = [(node, node + 1) for node in range(149)] + [(5, 140)]
    cycles = [(-1, -2), (-2, -1), (-2, 149), (200, 201), (201, 200)]
    edges = create_local_dataframe(
        spark, path_with_shortcut + cycles, "node bigint, next bigint"
    )
    nodes = create_local_dataframe(
        spark, zip([*range(-2, 150), 200, 201]), "node bigint"
    )
    expected = [(node, 15 - node if node <= 5 else 149 - node) for node in range(150)]
    assert values(shortest_distances_to_sink(nodes, edges)) == [
        (-2, 1),
        (-1, 2),
        *expected,
    ]


def test_connected_components_on_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[100], leaf) for leaf in nodes[100:200]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(40)] * 2
    result = connected_components(
        create_local_dataframe(spark, [*edges, (None, 1)], "a bigint, b bigint")
    )
    assert values(result) == [
        (node, root)
        for node, root in enumerate(find_connected_components(300, edges))
        if node != root
    ]


def test_latest_per_key_preserves_null_in_latest_record(spark):
    df = create_local_dataframe(
        spark,
        [("a", 5.0, 1), ("a", None, 2), ("a", None, 2)],
        "key string, value double, version int",
    )
    assert values(latest_per_key(df, ["key"], "version")) == [("a", None, 2)]


def test_anti_join_preserves_duplicate_unmatched_rows(spark):
    left_df, right_df = (
        create_local_dataframe(spark, zip(keys), "key string")
        for keys in ("aabbc", "bbbd")
    )
    assert values(anti_join_keys(left_df, right_df, ["key"]), "key") == ["a", "a", "c"]


@pytest.mark.parametrize("days", [0, 3, MAX_LISTED_DAYS + 5])
def test_prune_by_dates_keeps_only_requested_dates(spark, days):
    def make_dates_df(num_days):
        return spark.range(num_days).select(
            F.date_add(F.lit(MONDAY), F.col("id").cast("int")).alias("trade_date")
        )

    assert values(prune_by_dates(make_dates_df(3000), make_dates_df(days))) == values(
        make_dates_df(days)
    )
