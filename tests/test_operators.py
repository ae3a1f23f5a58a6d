from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.rows import to_multiset, day, create_df
from tillhouse.operators import duplicates
from tillhouse.operators.as_of import lookup_as_of
from tillhouse.operators.graph import connected_components, compute_shortest_distances
from tillhouse.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    join_null_safe,
    salted_join,
)
from tillhouse.operators.ranking import number_rows, get_top_k_per_group
from tillhouse.operators.repeat import replicate_rows
from tillhouse.operators.upsert import upsert
from tillhouse.session import session_settings

EDGE_SCHEMA = "source bigint, target bigint"


@pytest.fixture
def like_a_cluster(spark):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )


def test_lookup_as_of_returns_latest_version_on_or_before_each_date(spark):
    rng = Random(2)
    versions = {
        (rng.randrange(9), day(rng.randrange(20))): n or None for n in range(40)
    }
    lookups = [(rng.randrange(10), day(rng.randrange(-2, 25))) for _ in range(300)]
    expected = set()
    for key, dt in lookups:
        if dates := [
            valid_from
            for version_key, valid_from in versions
            if version_key == key and valid_from <= dt
        ]:
            expected.add((key, dt, max(dates), versions[key, max(dates)]))

    versions_df = create_df(
        spark, "key int, dt date, value int", [(*k, v) for k, v in versions.items()]
    )

    assert to_multiset(
        lookup_as_of(versions_df, create_df(spark, "key int, dt date", lookups), "key")
    ) == to_multiset(expected)


def test_rows_are_numbered_across_range_partitions(spark, like_a_cluster):
    rows = sorted((0 if n % 3 == 0 else n * 7919 % 101, n) for n in range(2000))
    running_totals = list(accumulate(value for value, _ in rows))

    numbered = number_rows(
        create_df(spark, "value int, id int", rows), ["value", "id"], F.col("value")
    )

    expected = [(*row, n + 1, running_totals[n]) for n, row in enumerate(rows)]
    assert to_multiset(numbered.rows) == to_multiset(expected)
    assert (numbered.count, numbered.total) == (2000, running_totals[-1])


def test_top_k_applies_partial_limit_before_shuffle(skewed, capsys):
    top_k_df = get_top_k_per_group(skewed, ["key"], [F.desc("id")], 2, "rank")
    top_k_df.explain()

    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert to_multiset(top_k_df.filter("key = 0")) == to_multiset(
        [(0, 59_997, 1), (0, 59_994, 2)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, like_a_cluster, skewed, how
):
    lookup_df = spark.range(1600).selectExpr("id % 800 AS key", "id AS value")
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = salted_join(
            skewed, lookup_df, ["key"], how, spread_by=F.xxhash64("id")
        )
        partition_counts = to_multiset(joined_df.select(F.spark_partition_id()))

    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
    assert max(partition_counts.values()) < partition_counts.total() / 10


def test_salted_join_preserves_rows_with_null_salt_input(spark):
    facts_df = spark.range(100).selectExpr(
        "7L AS key", "if(id < 50, id, NULL) AS number"
    )
    lookup_df = spark.range(10).toDF("key")
    assert (
        salted_join(facts_df, lookup_df, ["key"], spread_by=F.col("number")).count()
        == 100
    )


def test_salted_join_scales_salt_buckets_with_key_frequency(spark, like_a_cluster):
    facts_df = spark.range(20_000).selectExpr("id", "id % 50 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined_df = salted_join(
            facts_df, spark.range(50).toDF("key"), ["key"], spread_by=F.hash("id")
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            key_partition_counts = to_multiset(
                joined_df.select("key", F.spark_partition_id())
            )

    assert key_partition_counts.total() == 20_000
    assert 50 * 4 < len(key_partition_counts) <= 50 * 8


@pytest.mark.parametrize("claimed", [[], [(5, 1_000), (None, 1_000), (-1, 1_000)]])
def test_salted_join_is_correct_with_inaccurate_key_counts(spark, claimed):
    facts_df = spark.range(300).selectExpr("id", "nullif(id % 7, 6) AS key")
    lookup_df = spark.range(12).selectExpr("id % 6 AS key", "id AS value")
    key_counts_df = spark.createDataFrame(claimed, "key bigint, count bigint")

    joined_df = salted_join(
        facts_df, lookup_df, ["key"], "left", spread_by=F.col("id"), sizes=key_counts_df
    )

    assert to_multiset(joined_df) == to_multiset(
        facts_df.join(lookup_df, "key", "left")
    )


def test_null_safe_join_to_aggregate_allows_skew_join_optimization(
    like_a_cluster, skewed, capsys
):
    joined_df = join_null_safe(skewed, skewed.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcast_if_small_respects_row_limit(like_a_cluster, skewed, capsys):
    for row_count, expected in (
        (BROADCAST_ROW_LIMIT, True),
        (BROADCAST_ROW_LIMIT + 1, False),
    ):
        skewed.join(broadcast_if_small(skewed.select("id"), row_count), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected


def test_replicate_rows_distributes_large_counts_across_partitions(
    spark, like_a_cluster
):
    copy_counts = [(1, 1), (1, 256), (2, 257), (2, 3_000_001)]

    replicated_df = replicate_rows(
        create_df(spark, "day int, copies bigint", copy_counts), F.col("copies"), "day"
    )

    assert to_multiset(
        replicated_df.groupBy("day", "copies").count(), "day", "count"
    ) == to_multiset(copy_counts)
    partition_counts_df = (
        replicated_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(to_multiset(partition_counts_df, "count")) < (300_000,)


def test_upsert_matches_null_keys_preserves_unmatched_duplicates_and_is_idempotent(
    spark,
):
    target_df = create_df(
        spark, "key int, value int", [(1, 1), (1, 1), (2, 1), (2, 1), (None, 1)]
    )
    rows = [(1, 9, 2), (1, 99, 1), (3, 9, 1), (None, 9, 1)]
    updates_df = create_df(spark, "key int, value int, age int", rows)

    upserted_df = upsert(target_df, updates_df, ["key"], ["age"])

    assert to_multiset(upserted_df) == to_multiset(
        [(1, 9), (2, 1), (2, 1), (3, 9), (None, 9)]
    )
    assert to_multiset(
        upsert(upserted_df, updates_df, ["key"], ["age"])
    ) == to_multiset(upserted_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += [(1999, leaf) for leaf in range(1000, 1300)] + [(5000, 5000)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(create_df(spark, EDGE_SCHEMA, edges))
    ) == to_multiset(expected)


def test_shortest_distances_match_breadth_first_search(spark):
    rng = Random(4)
    edges = [*pairwise(range(34)), (33, 0), (50, 50)]
    edges += [(rng.randrange(40, 70), rng.randrange(40, 70)) for _ in range(45)]
    expected = {}
    for start in {source for source, _ in edges}:
        frontier, distance = {start}, 0
        while frontier := {
            b for a, b in edges if a in frontier and (start, b) not in expected
        }:
            distance += 1
            expected.update({(start, node): distance for node in frontier})

    distances_df = compute_shortest_distances(create_df(spark, EDGE_SCHEMA, edges))

    assert to_multiset(distances_df) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


@pytest.mark.parametrize("word_bits, most_marked", [(20, 1010), (0, 3002)])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_marked
):
    monkeypatch.setattr(duplicates, "_WORD_BITS", word_bits)
    duplicate_rows = [(key,) for key in [*range(500), None] * 2]
    df = create_df(
        spark, "key bigint", duplicate_rows + [(key,) for key in range(500, 2500)]
    )

    flagged_df = duplicates.flag_possible_duplicates(
        df, ["key"], duplicates.build_duplicate_filter(df, ["key"])
    )

    candidates = to_multiset(flagged_df.filter("may_repeat"), "key")
    assert (
        candidates >= to_multiset(duplicate_rows) and candidates.total() <= most_marked
    )
    assert candidates + to_multiset(
        flagged_df.filter("NOT may_repeat"), "key"
    ) == to_multiset(df)


def test_duplicate_filter_respects_string_collation(spark):
    df = create_df(spark, "key string", [("a",), ("A",)]).selectExpr(
        "key COLLATE UTF8_LCASE AS key"
    )

    flagged_df = duplicates.flag_possible_duplicates(
        df, ["key"], duplicates.build_duplicate_filter(df, ["key"])
    )

    assert to_multiset(flagged_df, "may_repeat") == {(True,): 2}
