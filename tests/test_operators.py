"""Test operators against brute-force results and check partition balance under key skew."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, greatest, least, lit, when

from cartera.operators import (
    constraints,
    graph,
    intervals,
    ordering,
    sketches,
    skew,
    timeline,
)
from cartera.operators.membership import id_difference, with_membership
from cartera.sources.literals import literal_rows
from tests.support import (
    at,
    row_multiset,
    largest_partition_share,
    explain_plan,
    collect_rows,
    settings,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

START_TIME = at("2025-01-01")


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


@pytest.fixture
def mostly_copies(spark):
    """Return a skewed DataFrame in which 90% of the rows are identical."""
    key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    return spark.range(8_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("partitions", [1, 5])
def test_number_rows_is_consecutive_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    keys = [rng.choice([None, 1, 1, 1, rng.randrange(50)]) for _ in range(300)]
    df = literal_rows(spark, [(key,) for key in keys], "key BIGINT").repartition(
        partitions
    )
    numbered = ordering.number_rows(df, ["key"], "n", start=100, step=10)
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert sorted(collect_rows(numbered)) == list(
        zip(range(100, 3_100, 10), sorted_keys)
    )


def test_number_rows_rejects_zero_step(mostly_copies):
    with pytest.raises(ValueError, match="step"):
        ordering.number_rows(mostly_copies, ["key"], "n", step=0)


def test_sort_rows_by_position_treats_null_as_largest(spark):
    df = literal_rows(spark, [(1, 2), (None, 2), (3, None), (4, 5)], "a INT, b INT")
    assert collect_rows(ordering.sort_rows(df, -2, 1)) == [
        (3, None),
        (4, 5),
        (1, 2),
        (None, 2),
    ]
    with pytest.raises(ValueError, match="position 0"):
        ordering.sort_rows(df, 0)


def test_sort_rows_spreads_duplicates_across_partitions(mostly_copies):
    assert largest_partition_share(mostly_copies.orderBy("key")) > 0.85
    assert largest_partition_share(ordering.sort_rows(mostly_copies, "key")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 60 + [None] * 40 + [9] * 30 + [2, 3, 4]
    facts = literal_rows(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key INT, x INT"
    )
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    lookup = literal_rows(spark, lookup_rows, "key BIGINT, y STRING")
    assert sum(map(len, skew.HotKeys.of(facts, ["key"]).hashes_by_pieces.values())) == 3
    assert row_multiset(skew.salted_join(facts, lookup, ["key"], how)) == row_multiset(
        facts.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(mostly_copies):
    key_counts = mostly_copies.groupBy("key").count()
    assert largest_partition_share(mostly_copies.join(key_counts, "key")) > 0.85
    assert (
        largest_partition_share(skew.salted_join(mostly_copies, key_counts, ["key"]))
        < 0.3
    )


def test_distinct_by_avoids_extra_group_by_shuffle_without_hot_keys(spark):
    df = spark.range(300).select(
        (col("id") % 50).alias("key"), (col("id") % 100).alias("x")
    )
    counts = skew.distinct_by(df, ["key"]).groupBy("key").count()
    assert explain_plan(counts).count("hashpartitioning") == 1
    assert row_multiset(counts, "count") == {(2,): 50}


def test_distinct_by_spreads_hot_key_across_partitions(spark):
    df = spark.range(3_000).withColumn("key", least("id", lit(100)))
    deduplicated = skew.distinct_by(df.union(df), ["key"])
    assert row_multiset(deduplicated) == row_multiset(df)
    assert largest_partition_share(deduplicated) < 0.3


def test_lookup_replication_is_bounded_with_many_hot_keys(spark):
    facts = spark.range(5_000).select(least(col("id") % 100, lit(49)).alias("id"))
    assert (
        50
        < skew.HotKeys.of(facts, ["id"]).copy_out(spark.range(50)).count()
        <= 50 + 2 * 8
    )


def test_salted_join_skips_salting_without_hot_keys(spark):
    assert "_salt" not in explain_plan(
        skew.salted_join(spark.range(100), spark.range(9), ["id"])
    )


def test_salted_join_rejects_full_outer_join(mostly_copies):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(mostly_copies, mostly_copies, ["key"], "full")


@pytest.mark.parametrize("null_is_member", [False, True])
def test_membership_and_difference_match_set_semantics_across_bigint_range(
    spark, null_is_member
):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, 2**63 - 2, None]
    members = {*ids[:-1:3], *([None] if null_is_member else [])}
    df = literal_rows(spark, [(id_,) for id_ in ids * 2], "id BIGINT")
    members_df = literal_rows(
        spark, [(id_,) for id_ in [*members, 999] * 2], "id BIGINT"
    )

    flags = row_multiset(with_membership(df, members_df, "id", "is_listed"))
    assert flags == {(id_, id_ is not None and id_ in members): 2 for id_ in ids}
    assert row_multiset(id_difference(df, members_df, "id")) == {
        (id_,): 1 for id_ in set(ids) - members
    }


@pytest.mark.parametrize(
    "keys", [range(50), [*range(20), *[0, 1] * 20]], ids=["even", "two hot"]
)
def test_with_previous_and_with_next_handle_uniform_and_skewed_keys(spark, keys):
    rng = random.Random(1)
    events = sorted(
        {
            (rng.choice(keys), hours_after_start(rng.randrange(90)), n % 4)
            for n in range(200)
        }
    )
    df = literal_rows(spark, events + events[:3], "key INT, at TIMESTAMP_NTZ, tie INT")
    result = timeline.with_previous(df, ["key"], ["at", "tie"], "before")
    result = timeline.with_next(result, ["key"], ["at", "tie"], "after")
    actual = {row[:3]: row[3:] for row in collect_rows(result)}

    expected = {event: [None, None] for event in events}
    for earlier, later in pairwise(events):
        if earlier[0] == later[0]:
            expected[later][0] = {"at": earlier[1], "tie": earlier[2]}
            expected[earlier][1] = {"at": later[1], "tie": later[2]}
    assert actual == {
        event: tuple(neighbours) for event, neighbours in expected.items()
    }


@pytest.mark.parametrize("hours_apart", [2, 0], ids=["over months", "in one instant"])
def test_with_previous_spreads_single_key_across_partitions(spark, hours_apart):
    events = [(1, hours_after_start(n * hours_apart), n) for n in range(3_000)]
    history = literal_rows(spark, events, "key INT, at TIMESTAMP_NTZ, tie INT")
    result = timeline.with_previous(history, ["key"], ["at", "tie"], "before")
    assert largest_partition_share(result) < 0.3


def test_threshold_crossings_track_running_balance_across_time_slices(spark):
    rng = random.Random(2)
    changes = [
        (n % 4, hours_after_start(24 * rng.randrange(300)), rng.randint(-9, 9))
        for n in range(900)
    ]
    thresholds = {0: 5, 1: -4, 2: 0}
    expected = []
    for key, threshold in thresholds.items():
        balance = 0
        for event_time in sorted({ts for row_key, ts, _ in changes if row_key == key}):
            was_above = balance > threshold
            balance += sum(
                change
                for row_key, ts, change in changes
                if (row_key, ts) == (key, event_time)
            )
            if (balance > threshold) != was_above:
                expected.append((key, event_time, balance, not was_above))
    crossings = timeline.threshold_crossings(
        literal_rows(spark, changes, "key INT, at TIMESTAMP_NTZ, change BIGINT"),
        literal_rows(
            spark, [*thresholds.items(), (3, None)], "key INT, threshold BIGINT"
        ),
        ["key"],
    )
    assert len(expected) > 10
    assert sorted(collect_rows(crossings)) == expected


def test_intervals_merge_within_gap_of_latest_end(spark):
    spans = [(0, 10), (1, 2), (1, 2), (12, 13), (16, 16), (17, 30), (20, 21)]
    df = literal_rows(
        spark,
        [
            (1, hours_after_start(start), hours_after_start(end), 1)
            for start, end in spans
        ],
        "key INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, n INT",
    )
    gap = timedelta(hours=2)
    merged = intervals.merge_intervals(df, ["key"], "a", "b", gap=gap, totals=["n"])
    assert sorted(collect_rows(merged)) == [
        (1, hours_after_start(0), hours_after_start(13), 4),
        (1, hours_after_start(16), hours_after_start(30), 3),
    ]


def test_overlapping_intervals_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(intervals, "_BLOCKS_PER_STRETCH", 3)
    rng = random.Random(3)
    starts = [rng.randrange(200) for _ in range(250)]
    spans = [
        (min(n % 30, 15), n, start, start + rng.choice([1, 1, 2, 5, 150]))
        for n, start in enumerate(starts)
    ]
    df = literal_rows(spark, spans, "key INT, id INT, a INT, b INT")
    candidates = intervals.drop_isolated_intervals(df, ["key"], "a", "b")
    assert candidates.count() < len(spans)
    pairs = intervals.overlapping_intervals(candidates, ["key"], "a", "b")
    actual = collect_rows(pairs.selectExpr("earlier.id AS one", "later.id AS other"))
    assert sorted((min(pair), max(pair)) for pair in actual) == [
        (x[1], y[1])
        for x, y in combinations(spans, 2)
        if x[0] == y[0] and max(x[2], y[2]) < min(x[3], y[3])
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(400, 460)]
    edges = literal_rows(
        spark, [*pairwise(chain), *star, *star, (7_000, 7_000)], "a INT, b INT"
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(401, 460), 500], 400
    )
    assert sorted(collect_rows(graph.connected_components(edges))) == sorted(
        expected.items()
    )


def test_page_rank_matches_reference_power_iteration(spark):
    weights = {(0, leaf): leaf for leaf in range(1, 30)} | {
        (1, 0): 2,
        (1, 2): 1,
        (40, 1): 5,
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = literal_rows(spark, rows, "source INT, target INT, weight INT")
    ranks = graph.page_rank(edges, iterations=4)
    assert dict(collect_rows(ranks, "node", "score")) == pytest.approx(scores)


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 3)
    exact_counts = {-1: 30_000, -2: 1_000, -3: 999, -4: 600}
    df = spark.range(100_000 - sum(exact_counts.values()), numPartitions=7)
    for value, count in exact_counts.items():
        df = df.union(spark.range(count).select(lit(value)))
    heavy_hitters = collect_rows(
        sketches.frequent_values(df.repartition(10), "id", share=0.01)
    )
    assert {-1, -2} <= {value for value, _, _ in heavy_hitters} <= {-1, -2, -3}
    for value, estimate, total_rows in heavy_hitters:
        assert 0 <= estimate - exact_counts[value] <= 333
        assert total_rows == 100_000


def test_validate_counts_violations_per_rule_and_invalid_rows(spark):
    row_rules = [
        constraints.not_null("no_key", "key"),
        constraints.max_digits("wide", "key", 2),
        constraints.max_length("long", "text", 2),
    ]
    values = [
        (1, "ñ😀"),
        (1, None),
        (-99, ""),
        (None, "abc"),
        (None, "a"),
        (100, "a"),
        (7, "a"),
    ]
    df = literal_rows(spark, values, "key INT, text STRING")
    existing_df = literal_rows(spark, [(7,), (8,), (8,)], "key INT")

    rules = [*row_rules, constraints.Unique("twice", "key")]
    violations = {"no_key": 2, "wide": 1, "long": 1, "twice": 3}
    assert constraints.validate(df, rules, existing_df) == constraints.ValidationResult(
        7, 3, violations
    )
    row_violations = collect_values(
        df.select(constraints.broken_rules(row_rules).alias("rules")), "rules"
    )
    assert row_violations == [None, None, None, "no_key,long", "no_key", "wide", None]


def test_hot_key_salt_bucket_count_scales_with_row_share(spark):
    facts = spark.range(10_000).select(greatest("id", lit(129)).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert list(skew.HotKeys.of(facts, ["key"], min_rows=50).hashes_by_pieces) == [
            32
        ]
