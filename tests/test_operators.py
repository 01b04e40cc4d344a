import random
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from orderlake.operators import joins
from orderlake.operators.components import find_connected_components
from orderlake.operators.cooccurrence import top_cooccurring_items
from orderlake.operators.quantiles import exact_quantiles
from orderlake.operators.sequences import OrderedGroups
from tests.support.rows import assert_same_rows, group_rows, to_dicts, values

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame of 3,000 rows in eight partitions; half the rows have the key ``hot``."""
    return spark.range(0, 3000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 101) END AS key",
        "pmod(hash(id), 50) AS value",
        "IF(id % 997 < 2, id, NULL) AS rare",
    )


def max_partition_fraction(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_native_window_functions(skewed, keys):
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("id")
    expected_df = skewed.withColumns(
        {
            "so_far": F.sum("value").over(ordered_window),
            "whole": F.sum("value").over(partition_window),
            "before": F.max("rare").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.min("rare").over(
                ordered_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    actual = OrderedGroups.of(skewed, keys, ["id"]).running(
        totals={"so_far": col("value")},
        overall={"whole": col("value")},
        previous={"before": col("rare")},
        following={"after": col("rare")},
    )
    assert_same_rows(actual.to_frame(), expected_df)


def test_ordered_groups_split_hot_key_into_buckets(skewed):
    bucket_sizes_df = (
        OrderedGroups.of(skewed, ["key"], ["id"]).rows.groupBy("key", "_piece").count()
    )
    assert max(values(bucket_sizes_df, "count")) < 400


def test_change_detection_handles_runs_spanning_multiple_buckets(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 900, 'a', 'b') AS state")
    assert values(
        OrderedGroups.of(df, [], ["id"]).changes_of("state").to_frame(), "id"
    ) == [0, 900]


def test_exact_quantiles(skewed):
    probabilities = {
        "low": Fraction(1, 5),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    expected = []
    for (key,), rows in group_rows(to_dicts(skewed), "key").items():
        sorted_values = sorted(row["value"] for row in rows)
        quantiles = {
            name: sorted_values[ceil(p * len(rows)) - 1]
            for name, p in probabilities.items()
        }
        expected.append({"key": key, "size": len(rows)} | quantiles)
    assert_same_rows(exact_quantiles(skewed, ["key"], "value", probabilities), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_unsalted_join(skewed, how, null_safe):
    lookup_df = skewed.filter("id < 60").groupBy("key").agg(F.min("id").alias("first"))
    null_safe_df = (
        joins.null_safe_join(skewed, lookup_df, ["key"], how) if null_safe else None
    )
    expected_df = null_safe_df or skewed.join(lookup_df, "key", how)
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how, null_safe), expected_df
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    joined_df = joins.lookup_join(df, spark.range(1600).toDF("key"), ["key"])
    assert max_partition_fraction(joined_df) < 0.25


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((500, n) for n in range(100, 200)),
    ]
    edges += [(300, 301), (301, 300), (400, 400)]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 200)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert values(components_df, "node", "root") == [*expected, (301, 300), (500, 100)]


@pytest.mark.parametrize("tiling", [{}, {"block_size": 7, "baskets_per_task": 40}])
def test_top_cooccurring_items_match_brute_force_pair_counts(spark, tiling):
    rng = random.Random(2)
    items = [f"item {n}" for n in range(30)]
    baskets = [rng.sample(items, rng.choice([1, 2, 2, 3, 25])) for _ in range(150)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        ranked = sorted(
            (-pair_counts[item, other], other)
            for other in items
            if pair_counts[item, other] > 1
        )
        expected += [
            (item, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(ranked[:3], 1)
        ]

    baskets_df = spark.createDataFrame(
        list(enumerate(baskets)), "basket int, items array<string>"
    )
    top_items_df = top_cooccurring_items(baskets_df, 3, 2, **tiling)
    assert values(top_items_df, "item", "position", "other", "together") == sorted(
        expected
    )


@pytest.mark.parametrize("most_pushed", [1, 100])
def test_filter_by_keys_with_in_list_and_range_predicates(
    spark, skewed, monkeypatch, most_pushed
):
    monkeypatch.setattr("orderlake.operators.joins._MAX_PUSHED_KEYS", most_pushed)
    keys = [None, "5", "77", "77", "it's \\ ${absent}"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    expected = (row for row in to_dicts(skewed) if row["key"] in keys)
    assert_same_rows(joins.filter_by_keys(skewed, keys_df, "key"), expected)
