"""Test that skew-safe operators match native Spark or brute-force results, including on hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    median,
    nullif,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from matinee.operators import medians
from matinee.operators.components import connected_components
from matinee.operators.lookup import LookupTable, null_safe_join
from matinee.operators.ordering import (
    top_per_group,
    with_lag_and_lead,
    with_ranks,
    with_running_totals,
)
from matinee.storage.scratch import materialize
from matinee.streaming.runner import session_settings
from tests.support import disable_broadcast_and_coalescing, assert_rows

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where two thirds of the rows share a key and half of those share a value."""
    return materialize(
        spark.range(ROWS, numPartitions=8).selectExpr(
            "id",
            "if(id % 3 = 0, string(id % 100), 'hot') AS key",
            "CASE WHEN id % 3 = 1 THEN -1D WHEN id % 50 = 0 THEN -0D WHEN id % 50 = 2 THEN 0D "
            "ELSE pow(hash(id) % 2000 / 100D, 3) END AS value",
        )
    )


@pytest.fixture
def large_plans(spark):
    with disable_broadcast_and_coalescing(spark):
        yield


@pytest.fixture
def all_partitions(spark):
    """Disable AQE partition coalescing while leaving broadcast joins enabled."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("partition", spark_partition_id()).toArrow()[
        "partition"
    ]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, large_plans, how):
    df = skewed.withColumn("key", when(col("value") != -1, col("key")))
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('3', 4), ('unused', 5) AS t(key, n)"
    )
    lookup = LookupTable(lookup_df, ["key"], highest=F.max("n"))
    assert not lookup.is_small and lookup.metrics == {"highest": 5}
    assert_rows(lookup.join(df, how), null_safe_join(df, lookup_df, ["key"], how))


def test_lookup_distributes_hot_key_across_partitions(spark, skewed, large_plans):
    lookup = LookupTable(spark.sql("SELECT 'hot' AS key, 1 AS n"), ["key"])
    assert largest_partition_share(lookup.join(skewed)) < 0.3


@pytest.mark.parametrize("text_length, broadcast", [(10, True), (30_000, False)])
def test_lookup_broadcast_uses_in_memory_size_not_disk_size(
    spark, skewed, capsys, text_length, broadcast
):
    lookup_df = spark.range(2000).selectExpr(
        "id", f"repeat('x', {text_length}) AS text"
    )
    LookupTable(lookup_df, ["id"]).join(skewed).explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("max_bracket_rows", [medians.MAX_BRACKET_ROWS, 2])
def test_medians_are_exact(spark, skewed, monkeypatch, max_bracket_rows):
    monkeypatch.setattr(medians, "MAX_BRACKET_ROWS", max_bracket_rows)
    edge_cases_df = spark.range(1000).selectExpr(
        "inline(array(('two ends' AS key, if(id < 500, -1e9, 1e9) + id AS value), "
        "('crowded' AS key, 1 + id * 1e-13 AS value), (string(NULL) AS key, double(id) AS value), "
        "('boundless' AS key, if(id < 500, id, double('inf')) AS value), ('nulls' AS key, double(NULL) AS value)))"
    )
    df = skewed.select("key", "value").union(edge_cases_df)
    expected_df = df.groupBy("key").agg(median("value"))
    assert dict(medians.exact_median(df, ["key"], "value", "median").collect()) == dict(
        expected_df.collect()
    )


def test_median_input_has_bounded_cardinality(spark, monkeypatch):
    monkeypatch.setattr(medians, "MAX_BRACKET_ROWS", 100)
    df = spark.range(ROWS).selectExpr("'only' AS key", "1 + id * 1e-9 AS value")
    assert (
        medians.with_median_input(df, ["key"], "value", "middle")
        .select("middle")
        .distinct()
        .count()
        <= 100
    )


def test_pooled_medians_match_rollup(spark, monkeypatch):
    monkeypatch.setattr(medians, "MAX_BRACKET_ROWS", 5)
    df = spark.range(2001).selectExpr(
        "id % 3 AS key", "sqrt(id) * (1 + id % 3) - 9 AS value"
    )

    def with_grand_total_key(input_df):
        return input_df.withColumn("key", explode(array("key", lit(None))))

    actual_df = medians.exact_median(
        df, ["key"], "value", "median", pool=with_grand_total_key
    )
    assert dict(actual_df.collect()) == dict(
        df.rollup("key").agg(median("value")).collect()
    )


def test_ranks_match_native_window(skewed, all_partitions):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id",
        count("*").over(window),
        rank().over(window.orderBy("value")) - 1,
        rank().over(window.orderBy(desc("value"))) - 1,
    )
    ranked_df = with_ranks(skewed, ["key"], "value").select(
        "id", "peers", "below", "above"
    )
    assert_rows(ranked_df, expected_df)
    assert largest_partition_share(ranked_df) < 0.3


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_native_window(skewed, all_partitions, keys):
    df = skewed.selectExpr("id", "key", "bigint(value) AS amount")
    window = Window.partitionBy(*keys)
    running_total = F.sum("amount").over(window.orderBy("id"))
    total = F.sum("amount").over(window)
    totals_df = with_running_totals(df, keys, "id", ["amount"])
    totals_df = totals_df.select("id", "amount_before", "amount_after", "amount_total")
    assert_rows(
        totals_df,
        df.select("id", running_total - col("amount"), total - running_total, total),
    )
    assert largest_partition_share(totals_df) < 0.3


def test_lag_and_lead_match_native_window(skewed, all_partitions):
    df = skewed.withColumn("value", nullif("value", lit(-1)))
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "id",
        row_number().over(window),
        lag("value").over(window),
        lead("value").over(window),
    )
    actual_df = with_lag_and_lead(df, ["key"], "id", "value").select(
        "id", "position", "previous", "following"
    )
    assert_rows(actual_df, expected_df)
    assert largest_partition_share(actual_df) < 0.3


def test_top_per_group_matches_native_window(skewed):
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_rows(
        top_per_group(skewed, ["key"], order_by, 7), expected_df.where("place <= 7")
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "one int, other int")),
        expected,
    )
