from itertools import permutations
from random import Random

import pytest

from tests.rows import to_multiset, create_df
from tillhouse.operators.similarity import find_nearest_sets, find_similar_sets
from tillhouse.session import session_settings

_RNG = Random(5)
SETS = {
    owner: set(_RNG.sample(range(40), _RNG.randint(1, 20))) for owner in range(-5, 25)
}
SETS |= {30: SETS[0], 31: SETS[0], 32: {99}}


@pytest.fixture
def members(spark):
    rows = [(owner, item) for owner, items in SETS.items() for item in items]
    return create_df(spark, "owner int, item bigint", rows)


def overlapping_pairs():
    for a, b in permutations(SETS, 2):
        if intersection_size := len(SETS[a] & SETS[b]):
            yield a, b, len(SETS[a]), len(
                SETS[b]
            ), intersection_size, intersection_size / len(SETS[a] | SETS[b])


def count_shuffled_rows(plan):
    """Return the total shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("block_size", [7, 512])
def test_similar_sets_match_brute_force(members, block_size):
    expected = [
        pair for pair in overlapping_pairs() if pair[0] < pair[1] and pair[5] >= 0.2
    ]

    assert to_multiset(find_similar_sets(members, 0.2, block_size)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("block_size", [7, 512])
def test_nearest_sets_match_brute_force(members, block_size):
    ranked_pairs = sorted(overlapping_pairs(), key=lambda pair: (-pair[5], pair[1]))
    expected = [
        pair for a in SETS for pair in [p for p in ranked_pairs if p[0] == a][:3]
    ]

    assert to_multiset(find_nearest_sets(members, 3, block_size)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("sets", [200, 800])
def test_shuffle_is_linear_in_input_and_output_for_identical_sets(spark, sets):
    members_df = spark.range(sets * 50).selectExpr(
        "id div 50 AS owner", "id % 50 AS item"
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nearest_df = find_nearest_sets(members_df, 5)
        output_count = len(nearest_df.collect())

    assert output_count == sets * 5
    assert (
        0
        < count_shuffled_rows(nearest_df._jdf.queryExecution().executedPlan())
        < 3 * (sets * 50 + output_count)
    )
