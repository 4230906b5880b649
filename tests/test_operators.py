import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, flatten, rand, when

from policylens.functions.measures import HALF_EVEN, mean, percentage
from policylens.operators import ordered
from policylens.operators.components import connected_components
from policylens.operators.joins import join_children, join_optional, join_summary
from policylens.operators.ordered import (
    BLOCK_COLUMN,
    aggregate_in_order,
    add_running_totals,
    split_hot_keys,
    collect_ordered,
)
from policylens.runtime import session_settings
from tests.compare import assert_same_rows, to_dicts

# Lower the AQE thresholds so a few thousand rows form a skewed partition, and disable broadcasts.
SMALL_SCALE_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture(scope="module")
def events(spark):
    """Return randomly ordered rows where key 1 and the null key each account for about a third."""
    rng = random.Random(0)
    rows = [
        (rng.choice([1, None, rng.randint(2, 60)]), seq, rng.randint(-9, 9))
        for seq in range(300)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key long, no long, value long")


@pytest.fixture
def spread_blocks(spark, tiny_blocks):
    """Disable coalescing so tiny blocks span multiple partitions, as a large key's blocks would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def collect_sorted_events(events_df):
    return sorted(to_dicts(events_df), key=lambda row: row["no"])


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_splits_only_hot_keys_into_ordered_bounded_blocks(events, spread_blocks):
    regular_df, hot_df = split_hot_keys(events, "key", ["no"])
    assert max(Counter(row["key"] for row in to_dicts(regular_df)).values()) <= 3
    assert max(Counter(row[BLOCK_COLUMN] for row in to_dicts(hot_df)).values()) <= 3
    assert hot_df.rdd.getNumPartitions() > 1
    block_ids = [
        row[BLOCK_COLUMN] for row in collect_sorted_events(hot_df) if row["key"] == 1
    ]
    assert block_ids == sorted(block_ids)
    assert_same_rows(regular_df.unionByName(hot_df.drop(BLOCK_COLUMN)), events)


def test_split_is_noop_without_hot_keys(events):
    assert split_hot_keys(events, "key", ["no"]) == (events, None)


@pytest.mark.parametrize("listed_keys", [1000, 1])
def test_running_totals_carry_over_between_blocks(
    events, spread_blocks, monkeypatch, listed_keys
):
    monkeypatch.setattr(ordered, "_LISTED_KEYS", listed_keys)
    totals, expected = Counter(), []
    for row in collect_sorted_events(events):
        totals[row["key"]] += row["value"]
        expected.append(row | {"total": totals[row["key"]]})
    assert_same_rows(
        add_running_totals(events, "key", ["no"], {"total": col("value")}), expected
    )


def test_ordered_aggregate_processes_all_rows_in_order(events, spread_blocks):
    expected = defaultdict(list)
    for row in collect_sorted_events(events):
        expected[row["key"]].append(row["value"])
    result_df = aggregate_in_order(
        events.withColumn("value", array("value")),
        "key",
        ["no"],
        lambda order_by: [flatten(collect_ordered("value", order_by)).alias("value")],
    )
    assert {row["key"]: row["value"] for row in to_dicts(result_df)} == expected


@pytest.fixture(scope="module")
def family(spark):
    """Return parents 0 to 2999 and skewed children: a third have key 7, the rest have even keys."""
    parents_df = (
        spark.range(3000, numPartitions=4).select("id", rand(1)).toDF("key", "a")
    )
    key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 1600 * 2)
    return parents_df, spark.range(12_000, numPartitions=8).select(key, rand(2)).toDF(
        "key", "b"
    )


def test_join_children_enables_skew_join_optimization(spark, family):
    parents_df, children_df = family
    with session_settings(spark, SMALL_SCALE_SKEW_CONF):
        baseline_df = parents_df.join(children_df, "key", "left")
        optimized_df = join_children(parents_df, children_df, "key")
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(optimized_df)
        assert_same_rows(optimized_df, baseline_df)


def test_join_summary_enables_skew_join_optimization(spark, family):
    _, children_df = family
    max_df = children_df.groupBy("key").agg(F.max("b").alias("highest"))
    with session_settings(spark, SMALL_SCALE_SKEW_CONF):
        baseline_df, optimized_df = (
            df.groupBy("key").agg(F.sum(col("b") / col("highest")).alias("shares"))
            for df in (
                children_df.join(max_df, "key"),
                join_summary(children_df, max_df, "key"),
            )
        )
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(optimized_df)
        assert_same_rows(optimized_df, baseline_df)


def test_optional_join_is_pruned_when_its_columns_are_unused(family):
    parents_df, children_df = family
    joined_df = join_optional(children_df, parents_df, "key")
    assert "Join" not in get_executed_plan(joined_df.select("key", "b"))
    assert_same_rows(joined_df, children_df.join(parents_df, "key", "left"))


@pytest.mark.parametrize("chunk_links", [1, 1_000_000])
def test_connected_components_resolves_long_chains(spark, chunk_links):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**40), 2**40), 120)
    star = [(2**50 + 500, 2**50 + leaf) for leaf in range(1000)]
    self_loop_and_duplicates = [(2**60, 2**60), (2**61, 2**61 + 1), (2**61 + 1, 2**61)]
    edges = [*zip(chain, chain[1:], strict=False), *star, *self_loop_and_duplicates]

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        roots_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), chunk_links
        )

    components = [chain, [leaf for _, leaf in star], [2**61, 2**61 + 1]]
    expected = [
        {"node": node, "root": min(ids)}
        for ids in components
        for node in sorted(ids)[1:]
    ]
    assert_same_rows(roots_df, expected)


def test_percentage_avoids_double_rounding(spark):
    just_below_tie = ("1234499.99", "10000000.00")
    ties = [
        ("1.00", "16.00"),
        ("-1.00", "800.00"),
        ("201.00", "20000.00"),
        ("3.00", "16.00"),
    ]
    large_ratio = ("99999999999999999.99", "0.07")
    pairs = [tuple(map(Decimal, pair)) for pair in (just_below_tie, *ties, large_ratio)]
    df = spark.createDataFrame(
        pairs, "part decimal(38,2), whole decimal(38,2)"
    ).withColumns(
        {
            "up": percentage("part", "whole"),
            "even": percentage("part", "whole", 1, HALF_EVEN),
        }
    )
    for row in to_dicts(df):
        exact = 100 * row["part"] / row["whole"]
        assert row["up"] == exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row["even"] == exact.quantize(Decimal("0.1"), ROUND_HALF_EVEN)


def test_mean_returns_nearest_double_to_exact_value(spark):
    rng = random.Random(5)
    rows = [(i % 200, Decimal(rng.randint(-9999, 9999)) / 100) for i in range(1400)]
    df = spark.createDataFrame(rows, "key long, score decimal(5,2)")
    for key, actual in df.groupBy("key").agg(mean("score")).collect():
        assert actual == float(
            Fraction(sum(score for k, score in rows if k == key)) / 7
        )
