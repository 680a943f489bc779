"""Tests that compare the operators with brute-force reference implementations on skewed input."""

import math
from collections import Counter
from fractions import Fraction
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from rackledger.operators import latest
from rackledger.operators.hierarchy import with_ancestor_path
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.merge import find_new_rows, upsert
from rackledger.operators.ordering import (
    with_row_number,
    get_quantile_rows,
    top_k,
    with_preceding_max,
)
from rackledger.operators.reconcile import (
    check_referential_integrity,
    compute_key_coverage,
)
from rackledger.operators.reshape import flatten, union_with_tag
from rackledger.operators.skew import with_shard
from rackledger.session import session_settings
from tests.builders import at, frame
from tests.support import rows


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = frame(
        spark,
        "key string, no int, value string",
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
    )
    assert rows(latest.last_per_key(df, ["key"], ["no"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]
    assert rows(latest.first_per_key(df, ["key"], ["no"])) == [
        (None, 1, "x"),
        ("a", 1, "old"),
    ]


def test_rows_with_null_key_column_are_not_deduplicated(spark):
    df = frame(
        spark,
        "a int, b int, no int",
        [(1, 1, 2), (1, 1, 1), (1, None, 3), (1, None, 4)],
    )
    assert rows(latest.drop_later_arrivals(df, ["a", "b"], ["no"]), "no") == [
        (1,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("inlined_moments", [0, 100])
def test_latest_snapshot_per_source_and_overall(spark, monkeypatch, inlined_moments):
    monkeypatch.setattr(latest, "MAX_INLINED_MOMENTS", inlined_moments)
    polls = [
        ("a", at(0), 1),
        ("a", at(1), 2),
        ("a", at(1), 3),
        ("b", at(1), 4),
        ("b", at(2), 5),
    ]
    df = frame(spark, "source string, collection_timestamp timestamp, no int", polls)
    assert rows(latest.get_latest_snapshot(df, ["source"]), "no") == [(2,), (3,), (5,)]
    assert rows(latest.get_latest_snapshot(df, []), "no") == [(5,)]
    assert rows(latest.get_latest_snapshot(df.limit(0), [])) == []


def test_find_new_rows_matches_null_keys_by_origin(spark):
    stored_df = frame(spark, "key int, run int", [(1, 1), (None, 1)])
    batch_df = frame(spark, "key int, run int", [(1, 2), (2, 2), (None, 1), (None, 2)])
    assert rows(find_new_rows(batch_df, stored_df, ["key"])) == [(2, 2)]
    assert rows(find_new_rows(batch_df, stored_df, ["key"], origin=["run"])) == [
        (None, 2),
        (2, 2),
    ]


def test_upsert_is_order_independent_and_idempotent(spark):
    batches = [
        [("a", at(0), "first"), ("b", at(0), "gone")],
        [("a", at(5), "middle")],
        [("a", at(9), None)],
    ]
    expected = [("a", at(9), None, at(0), at(9)), ("b", at(0), "gone", at(0), at(0))]
    for order in permutations(batches):
        state_df = None
        for batch in (*order, order[0]):
            state_df = upsert(
                state_df,
                frame(spark, "key string, seen timestamp, value string", batch),
                ["key"],
                ["seen"],
            )
        assert rows(state_df) == expected


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small input is partitioned like large input."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced, groups):
    rng = Random(2)
    data = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(40), row_id)
        for row_id in range(3000)
    ]
    df = frame(spark, "team string, score int, no int", data)
    group_counts, expected = Counter(), []
    for team, _, row_id in sorted(data, key=lambda row: (-row[1], row[2])):
        group = team if groups else "all"
        group_counts[group] += 1
        expected.append((row_id, group_counts[group]))
    assert rows(
        with_row_number(df, [F.desc("score"), "no"], "place", groups), "no", "place"
    ) == sorted(expected)


def test_top_k_returns_all_rows_when_fewer_than_k(spark):
    assert rows(top_k(spark.range(1000), [F.desc("id")], 2)) == [(998, 2), (999, 1)]
    assert rows(top_k(spark.range(3, numPartitions=3), [F.desc("id")], 5)) == [
        (0, 3),
        (1, 2),
        (2, 1),
    ]


def test_preceding_max_carries_across_days_and_gaps(spark):
    rng = Random(3)
    hours = rng.sample(range(24 * 60), 300)
    data = [
        (rng.choice("aaab"), at(hours=hour), rng.randrange(hour + 1)) for hour in hours
    ]
    df = frame(spark, "key string, time timestamp, value int", data)
    expected = [
        (key, time, max((v for k, t, v in data if k == key and t < time), default=None))
        for key, time, _ in data
    ]
    result = with_preceding_max(df, ["key"], ["time"], "value", "best")
    assert rows(result, "key", "time", "best") == sorted(expected)


@pytest.mark.parametrize("landmark_share", [0.02, 0.6])
def test_ancestor_paths_match_naive_traversal_of_chains_cycles_and_missing_parents(
    spark, landmark_share
):
    rng = Random(4)
    parents = {node: node + 1 for node in range(200)}
    parents |= {300 + step: 300 + (step + 1) % 70 for step in range(70)}
    parents |= {400: 400, 401: None}
    parents |= {
        node: rng.choice([0, 0, 300, *parents, *range(500, 700)])
        for node in range(500, 700)
    }
    landmarks = {node for node in parents if rng.random() < landmark_share} | {199, 333}

    def get_expected_path(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        return [node for node in visited if node in landmarks]

    edges = [
        ("here", node, parent, node if node in landmarks else None)
        for node, parent in parents.items()
    ]
    edges_df = frame(
        spark,
        "site string, node int, parent int, landmark int",
        [*edges, ("elsewhere", 200, None, 200)],
    )
    start_nodes = [None, 999, *parents]
    df = frame(
        spark, "site string, start int", [("here", start) for start in start_nodes]
    )
    paths = dict(
        rows(with_ancestor_path(df, "start", edges_df, ["site"]), "start", "trail")
    )
    assert paths == {start: get_expected_path(start) for start in start_nodes}


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark, monkeypatch):
    def is_broadcast(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()

    lookup_df = spark.range(5_000_000).selectExpr("id % 100 AS key").distinct()
    assert is_broadcast(broadcast_if_small(lookup_df))
    monkeypatch.setattr("rackledger.operators.lookup.MAX_BROADCAST_BYTES", 500)
    assert not is_broadcast(broadcast_if_small(lookup_df))


def test_only_hot_keys_are_sharded(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id < 1020 THEN id END AS key", "id"
    )
    shard_sizes = rows(with_shard(df, ["key"], 100).groupBy("key", "shard").count())
    assert Counter(key for key, _, _ in shard_sizes) == {
        0: 10,
        None: 20,
        **dict.fromkeys(range(1000, 1020), 1),
    }
    assert (
        sum(size for _, _, size in shard_sizes) == 3000
        and max(size for _, _, size in shard_sizes) < 140
    )


def test_flattens_structs_and_unions_different_schemas(spark):
    rack_expr = "named_struct('site', named_struct('id', 2), 'tags', array(3))"
    flat_df = flatten(spark.sql(f"SELECT 1 AS id, {rack_expr} AS rack"))
    assert flat_df.columns == ["id", "rack_site_id", "rack_tags"]
    union_df = union_with_tag({"full": flat_df, "bare": flat_df.select("id")})
    assert rows(union_df) == [("bare", 1, None, None), ("full", 1, 2, [3])]


def test_referential_integrity_check_finds_orphans_and_unused_keys(spark):
    parent_df = frame(
        spark,
        "run int, key string",
        [(1, "used"), (1, "used"), (1, "idle"), (1, None), (2, "lost")],
    )
    child_rows = [
        (1, "used", 1),
        (1, "used", 1),
        (1, "used", 2),
        (1, "lost", None),
        (1, None, 3),
    ]
    child_df = frame(spark, "run int, key string, id int", child_rows)
    assert rows(
        check_referential_integrity(parent_df, child_df, ["run"], "key", "id")
    ) == [
        (1, "idle", "unused", 0, 2, 2),
        (1, "lost", "orphan", 0, 2, 2),
        (1, "used", "ok", 2, 2, 2),
        (2, "lost", "unused", 0, 1, 0),
    ]


def test_key_coverage_counts_each_record_once(spark):
    records_df = frame(
        spark, "keys array<string>", [(["a", "b@x", "b@y"],), (["A", "b"],)]
    )
    coverage_df = compute_key_coverage(
        records_df, {"first": "a", "label": "b@*", "absent": "c"}
    )
    assert rows(coverage_df) == [
        ("absent", 0, 2, "MISSING"),
        ("first", 1, 2, "OK"),
        ("label", 1, 2, "OK"),
    ]


@pytest.mark.parametrize("share", [Fraction(1, 1000), Fraction(95, 100), Fraction(1)])
def test_quantiles_are_exact_when_group_spans_many_partitions(spark, share):
    data = [(None if i % 3 else i % 7, i * 37 % 101) for i in range(600)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(
            get_quantile_rows(
                frame(spark, "key int, value int", data), ["key"], ["value"], share
            )
        )
    groups = {
        key: sorted(value for row_key, value in data if row_key == key)
        for key in (None, *range(7))
    }
    assert actual == [
        (key, len(values), values[math.ceil(share * len(values)) - 1])
        for key, values in groups.items()
    ]
