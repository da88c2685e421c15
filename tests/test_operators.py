"""Tests comparing operators with brute-force implementations on synthetic data with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweir.functions.clock import epoch_seconds
from logweir.operators import cooccurrence, ranking, sequences, windows
from logweir.operators.cooccurrence import count_cooccurrences
from logweir.operators.quantiles import values_at_positions
from logweir.operators.skew import salted_join, with_group_totals
from logweir.session import defaults
from tests.support import at, collect_sorted_rows

_random = random.Random(7)
# (key, second, seq, value) tuples, sorted by the first three fields.
ROWS = sorted(
    (
        _random.choice(["hot"] * 4 + [*"abcdefg", None]) or "",
        _random.randrange(400),
        seq,
        _random.choice([None, *range(-3, 9)]),
    )
    for seq in range(600)
)
ORDER = ["ts", "seq"]


@pytest.fixture(scope="module")
def frame(spark):
    """Return ``ROWS`` as a DataFrame in random order, with empty keys converted to null."""
    rows = [(key or None, at(second), seq, value) for key, second, seq, value in ROWS]
    schema = "key string, ts timestamp_ntz, seq int, value int"
    return spark.createDataFrame(_random.sample(rows, len(rows)), schema).cache()


def group_rows_by_key():
    return [list(rows) for _, rows in groupby(ROWS, lambda row: row[0])]


def group_rows_by_window(length, slide):
    values_by_window = defaultdict(list)
    for key, second, _, value in ROWS:
        for window_end in range(0, 500 + length, slide):
            if window_end - length <= second < window_end:
                values_by_window[at(window_end), key or None].append(value)
    return values_by_window


@pytest.mark.parametrize("length, slide", [(60, 10), (25, 10), (10, 10), (10, 30)])
def test_sliding_window_counts_and_distinct_counts(frame, length, slide):
    expected = group_rows_by_window(length, slide)
    runs_df = windows.sliding_runs(frame, ["key"], {"n": F.count("*")}, length, slide)
    assert Counter(
        collect_sorted_rows(windows.explode_windows(runs_df, slide))
    ) == Counter((*window, len(values)) for window, values in expected.items())
    distinct_counts_df = windows.sliding_distinct_counts(
        frame, ["key"], "value", length, slide
    )
    assert Counter(collect_sorted_rows(distinct_counts_df)) == Counter(
        (*window, len(values), len(set(values))) for window, values in expected.items()
    )


def test_top_n_per_step_matches_brute_force_ranking(spark):
    runs = []
    for name in range(300):
        start = 5 * _random.randrange(-70, 70)
        length = 5 * _random.choice([1, 1, 2, 3, 8, 16, 17, 64, 100])
        runs.append((name, _random.randrange(6), start, start + length))
    expected = []
    for step in range(-400, 900, 5):
        active_runs = [
            (-score, name) for name, score, start, stop in runs if start <= step < stop
        ]
        expected += [
            (step, rank, name)
            for rank, (_, name) in enumerate(sorted(active_runs)[:3], 1)
        ]
    runs_df = spark.createDataFrame(
        runs, "name int, score int, start bigint, stop bigint"
    )
    top_n_df = ranking.top_n_per_step(runs_df, [F.desc("score"), "name"], 3, 5)
    assert collect_sorted_rows(top_n_df, "at", "rank", "name") == expected


@pytest.mark.parametrize("ranges", [9, 5_000])
def test_range_partitioned_ranking_matches_row_number(frame, ranges):
    non_null_df = frame.dropna()
    order_by = [-F.col("value"), F.col("key"), F.col("seq")]
    expected_df = non_null_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    bucketed_df = ranking.with_sort_range(non_null_df, order_by, ranges)
    assert (
        max(Counter(collect_sorted_rows(bucketed_df, "sort_range")).values())
        < len(ROWS) / 6
    )
    assert collect_sorted_rows(
        ranking.rank_in_groups(bucketed_df, "key", order_by)
    ) == collect_sorted_rows(expected_df)

    sorted_rows = sorted(
        (-value, key, seq) for key, _, seq, value in ROWS if key and value is not None
    )
    expected = [(rank, seq) for rank, (_, _, seq) in enumerate(sorted_rows, 1)]
    assert (
        collect_sorted_rows(ranking.rank_overall(non_null_df, order_by), "rank", "seq")
        == expected
    )


def test_lag_and_lead_cross_partition_boundaries(frame):
    expected = []
    for rows in group_rows_by_key():
        padded_seqs = [None, *(seq for _, _, seq, _ in rows), None]
        expected += zip(padded_seqs[1:], padded_seqs, padded_seqs[2:])
    result_df = sequences.with_previous(frame, ["key"], ORDER, ["seq"])
    result_df = sequences.with_next(result_df, ["key"], ORDER, ["seq"])
    assert collect_sorted_rows(result_df, "seq", "previous.seq", "next.seq") == sorted(
        expected
    )


def test_running_sum_carries_across_partitions(frame):
    expected = [
        (row[2], sum(earlier[3] or 0 for earlier in rows[: index + 1]))
        for rows in group_rows_by_key()
        for index, row in enumerate(rows)
    ]
    result_df = sequences.with_running_sum(
        frame.fillna(0), ["key"], ORDER, F.col("value"), "total"
    )
    assert collect_sorted_rows(result_df, "seq", "total") == sorted(expected)


def test_sessionization_with_counters_and_latest_values(frame):
    expected = []
    for rows in group_rows_by_key():
        for index, (_, second, seq, value) in enumerate(rows):
            if index == 0 or second - rows[index - 1][1] > 6:
                session_start = second
                positive_count = 0
                latest_value = None
            positive_count += (value or 0) > 0
            ends_session = index == len(rows) - 1 or rows[index + 1][1] - second > 6
            expected.append(
                (seq, at(session_start), ends_session, positive_count, latest_value)
            )
            latest_value = latest_value if value is None else value
    sessions_df = sequences.with_sessions(
        frame,
        "key",
        ORDER,
        epoch_seconds("ts"),
        6,
        counters={"positives": F.col("value") > 0},
        latest={"latest": F.col("value")},
    )
    columns = ["seq", "session_start", "ends_session", "positives", "latest"]
    assert collect_sorted_rows(sessions_df, *columns) == sorted(expected)


def test_group_totals_are_added_to_every_row(frame):
    aggregations = {"rows": (F.sum, F.lit(1)), "first": (F.min, "ts")}
    result_df = with_group_totals(frame.fillna(""), ["key"], aggregations, ["seq"])
    expected = [
        (row[2], len(rows), at(rows[0][1]))
        for rows in group_rows_by_key()
        for row in rows
    ]
    assert collect_sorted_rows(result_df, "seq", "rows", "first") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], ["key", "n"]
    )
    columns = ["seq", "key", "n"]
    expected = collect_sorted_rows(frame.join(lookup_df, "key", how), *columns)
    assert (
        collect_sorted_rows(
            salted_join(frame, lookup_df, "key", ["seq"], how), *columns
        )
        == expected
    )


def test_values_at_positions_across_several_bins(frame):
    positions = {
        "low": lambda _: F.lit(1),
        "middle": lambda n: F.ceil(n / 2),
        "high": lambda n: n,
    }
    histogram_df = frame.dropna().groupBy("key", "value").count()
    expected = []
    for rows in group_rows_by_key()[1:]:
        values = sorted(value for *_, value in rows if value is not None)
        expected.append(
            (rows[0][0], values[0], values[(len(values) - 1) // 2], values[-1])
        )
    assert (
        collect_sorted_rows(
            values_at_positions(histogram_df, "key", "value", positions, 3)
        )
        == expected
    )


@pytest.mark.parametrize(
    "items_per_block, per_task", [(1_000, 10**6), (7, 10**6), (7, 20)]
)
def test_cooccurrence_counts_are_independent_of_block_and_shard_size(
    spark, items_per_block, per_task
):
    owners = {
        f"item{n}": {0, *_random.sample(range(30), _random.randrange(9))}
        for n in range(40)
    }
    expected = [
        (a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b]))
        for a, b in combinations(sorted(owners), 2)
        if len(owners[a] & owners[b]) >= 2
    ]
    rows = [(owner, item) for item in owners for owner in owners[item]]
    memberships_df = spark.createDataFrame(rows, "who int, what string")
    assert (
        collect_sorted_rows(
            count_cooccurrences(
                memberships_df, "who", "what", 2, items_per_block, per_task
            )
        )
        == expected
    )


def test_owner_with_all_items_does_not_cause_pair_explosion(spark, monkeypatch):
    cell_count = spark.sparkContext.accumulator(0)
    original_cells = cooccurrence._cells

    def spy_on_cells(*args):
        for chunk in original_cells(*args):
            cell_count.add(len(chunk))
            yield chunk

    monkeypatch.setattr(cooccurrence, "_cells", spy_on_cells)
    memberships_df = spark.range(4_000).selectExpr(
        "explode(array(-1, greatest(id, 1))) AS who", "id"
    )
    assert collect_sorted_rows(
        count_cooccurrences(memberships_df, "who", "id", 2, 1_024, 1_000)
    ) == [(0, 1, 2, 2, 2)]
    assert cell_count.value == 4_002


def test_block_pairs_for_skewed_owner_are_unique_and_distributed_across_tasks(spark):
    blocks_df = spark.range(100).selectExpr(
        "id div 99 AS owner", "id AS block", "1 AS shards", "array(id) AS slots"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with defaults(spark, shuffle_join_conf):
        pairs_df = cooccurrence._join_block_pairs(blocks_df)
        block_pairs = pairs_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [*combinations_with_replacement(range(99), 2), (99, 99)]
    assert sorted((*pair.slots_a, *pair.slots_b) for pair in block_pairs) == expected
    assert len({pair.task for pair in block_pairs if pair.owner == 0}) > 2
