"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.operators.as_of import as_of_join
from shelfcast.operators.components import connected_components
from shelfcast.operators.frequent_pairs import find_frequent_pairs
from shelfcast.operators.layout import fixed_layout
from shelfcast.operators.ridge import fit_ridge_per_group
from shelfcast.operators.running_totals import with_running_totals
from shelfcast.operators.skew import salted_join
from shelfcast.session import session_option
from tests.failures import losing_machines
from tests.support import assert_same_rows, make_dataframe, collect_rows


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to simulate large-table plans."""
    with (
        session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_option(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    rows = [("hot", n % 7) for n in range(200)] + [
        ("cold", 1),
        ("alone", 2),
        *[(None, 3)] * 90,
    ]
    facts_df = make_dataframe(spark, rows, "key string, fact int")
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    facts_df = spark.range(0, 6400, numPartitions=64).select(
        (col("id") * 0).alias("key")
    )
    joined_df = salted_join(facts_df, spark.range(3).toDF("key"), ["key"])
    rows_per_partition = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert rows_per_partition.total() == 6400
    assert max(rows_per_partition.values()) < 0.6 * 6400


def test_as_of_join_finds_latest_event_with_skewed_keys(spark, as_if_large):
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["cold", "alone", None]
    facts = [(rng.choice(keys), rng.choice([None, *range(30)])) for _ in range(400)]
    events = [
        ("hot", None, 1),
        ("hot", 10, 2),
        ("hot", 20, None),
        ("cold", 15, 4),
        (None, 1, 5),
    ]

    def find_latest_event(key, time):
        if None in (key, time):
            return None
        prior_events = [
            (ts, value) for k, ts, value in events if k == key and (ts or 0) <= time
        ]
        return prior_events[-1] if prior_events else None

    actual_df = as_of_join(
        make_dataframe(spark, facts, "key string, time int"),
        make_dataframe(spark, events, "key string, time int, value int"),
        ["key"],
        "time",
    )
    assert Counter(actual_df.collect()) == Counter(
        (*fact, find_latest_event(*fact)) for fact in facts
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [(row_id, rng.choice([0, 0, 5, 17])) for row_id in range(500)]
    amounts = {"rank": lit(1), "so_far": col("amount")}
    df = make_dataframe(spark, rows, "id int, amount int")
    actual_df = with_running_totals(df, [desc("amount"), "id"], amounts)
    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = accumulate(amount for _, amount in rows)
    assert_same_rows(
        actual_df, [(*rows[n], n + 1, total) for n, total in enumerate(totals)]
    )


def test_salted_join_and_running_totals_recover_from_executor_loss(spark, as_if_large):
    facts_df = spark.range(900).repartition("id").withColumn("key", least("id", lit(5)))
    with losing_machines(spark) as injected_failures:
        joined_df = salted_join(facts_df, spark.range(6).toDF("key"), ["key"])
        actual = with_running_totals(joined_df, ["id"], {"rank": lit(1)}).toArrow()
    assert injected_failures
    assert_same_rows(actual, [(min(n, 5), n, n + 1) for n in range(900)])


@pytest.mark.parametrize(("min_shared", "block_size"), [(3, 100), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_shared, block_size):
    rng = random.Random(2)
    sizes = [30, 25, 20, 12, 9, 9, 6, *rng.choices(range(1, 5), k=120)]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    actual_df = find_frequent_pairs(
        make_dataframe(spark, basket_items, "basket int, item int"),
        min_shared,
        block_size,
    )
    assert_same_rows(
        actual_df, [(*pair, n) for pair, n in pair_counts.items() if n >= min_shared]
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark):
    large_baskets_df = spark.range(100_000).select(
        explode(lit([0, 1])).alias("basket"), "id"
    )
    basket_items_df = large_baskets_df.toDF("basket", "item").union(
        make_dataframe(spark, [(2, 5), (2, 9)], "b int, i long")
    )
    assert_same_rows(find_frequent_pairs(basket_items_df, 3), [(5, 9, 3)])


@pytest.mark.parametrize("remainder", [0, 100])
def test_connected_components_on_long_chain_star_and_pair(spark, remainder):
    chain = [(n, n + 1) for n in range(100, 400)]
    star = [(50, n) for n in range(10, 40)]
    edges_df = make_dataframe(
        spark, [*chain, *star, (2, 1), (1, 2), (7, 7)], "a int, b int"
    )
    components = [range(100, 401), [*range(10, 40), 50], [1, 2]]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert_same_rows(connected_components(edges_df, remainder), expected)


def test_ridge_matches_closed_form_solution(spark):
    rng = random.Random(3)
    groups = defaultdict(list)
    for _ in range(60):
        x, y, z = (rng.randrange(50) for _ in range(3))
        groups["noisy"].append((x, y, z, 2 * x - y + rng.randrange(9)))
        groups["constant feature"].append((x, y, 50, x + z))
        groups["collinear"].append((x, 2 * x, z, y))
        groups["constant label"].append((x, y, z, 4))
    groups["single row"].append((1, 2, 3, 4))

    def solve_ridge(rows):
        data = np.array(rows, dtype=float)
        means = data.mean(axis=0)
        x, y = (data - means)[:, :3], (data - means)[:, 3]
        weights = np.linalg.solve(x.T @ x + np.eye(3), x.T @ y)
        r2 = 1 - ((y - x @ weights) ** 2).sum() / (y @ y) if y.any() else None
        return len(rows), means[3] - means[:3] @ weights, *weights, r2

    training_rows = [(name, *row) for name, rows in groups.items() for row in rows]
    training_df = make_dataframe(
        spark, training_rows, "name string, x int, y int, z int, label int"
    )
    actual_df = fit_ridge_per_group(training_df, ["name"], ["x", "y", "z"], "label")
    assert_same_rows(
        actual_df, [(name, *solve_ridge(rows)) for name, rows in groups.items()]
    )


def test_fixed_layout_is_independent_of_input_order_and_partitioning(spark):
    def collect_layout(df):
        with fixed_layout(df, ["id"]) as partitioned_df:
            return collect_rows(
                partitioned_df.select("id", monotonically_increasing_id())
            )

    assert collect_layout(spark.range(0, 99, 1, 2)) == collect_layout(
        spark.range(98, -1, -1, 7)
    )
