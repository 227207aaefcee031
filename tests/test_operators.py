"""Tests for the generic operators against plain Python references, using multi-partition data with a hot key."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    spark_partition_id,
)

from pollscope.operators import joins, quality, ranking, summaries
from pollscope.operators.sampling import sample_per_group, hash_uniform
from pollscope.session import collect_at_most, create_local_dataframe
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def facts(wide_spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 1000 END AS key"
    return wide_spark.range(60_000, numPartitions=4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_distributes_hot_key_and_preserves_rows(wide_spark, facts, how):
    dimension_df = wide_spark.range(1_000).selectExpr("id % 900 AS key", "id AS detail")
    joined_df = joins.join_dimension(
        facts, dimension_df, "key", spread_by="id", how=how
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts.join(dimension_df, "key", how)
    )
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter("key = 7")
    hot_rows_per_task = dict(hot_key_df.groupBy("task").count().collect())
    assert max(hot_rows_per_task.values()) < 0.5 * sum(hot_rows_per_task.values())


def test_broadcast_if_small_respects_row_limit(facts):
    key_counts_df = facts.groupBy("key").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        facts.join(joins.broadcast_if_small(key_counts_df), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        facts.join(joins.broadcast_if_small(key_counts_df, max_rows=10), "key")
    )


def test_join_dimension_respects_broadcast_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    facts_df = spark.range(100).selectExpr("id", "id % 5 AS key")
    for text_length, is_broadcast in ((10, True), (5_000, False)):
        dimension_df = spark.range(50).selectExpr(
            "id AS key", f"repeat(string(id), {text_length}) AS text"
        )
        assert (
            "SortMergeJoin"
            not in get_physical_plan(
                joins.join_dimension(facts_df, dimension_df, "key", spread_by="id")
            )
        ) == is_broadcast


def test_attach_details_joins_within_and_above_pushdown_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_PUSHED_KEYS", 3)
    details_df = spark.range(1, 100).selectExpr("id", "-id AS detail")
    for row_count in (3, 9):
        result_df = joins.attach_details(spark.range(row_count), details_df, "id")
        assert collect_sorted_tuples(result_df) == [
            (n, -n or None) for n in range(row_count)
        ]


@pytest.mark.parametrize("max_ranges", [10_000, 20])
def test_id_range_filter_keeps_requested_ids_with_bounded_false_positives(
    wide_spark, facts, max_ranges
):
    requested_ids_df = wide_spark.range(1_000, 3_000, 7).union(
        create_local_dataframe(wide_spark, zip([-(2**63), None]), "id bigint")
    )
    matched_ids = {
        row.id
        for row in joins.IdRangeFilter(requested_ids_df, max_ranges)
        .narrow(facts, "id")
        .collect()
    }
    assert set(range(1_000, 3_000, 7)) <= matched_ids <= set(range(500, 3_500))


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_global_row_number_has_no_gaps_across_partitions(facts):
    df = facts.filter("id < 3000")
    actual = collect_sorted_tuples(
        ranking.with_global_row_number(df, [desc_nulls_last("key"), "id"]),
        "position",
        "id",
        "total",
    )
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    assert actual == [
        (position, row.id, 3000) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert ranking.with_global_row_number(df.filter("id < 0"), ["id"]).count() == 0


def test_running_total_spans_partitions_and_keeps_null_group(facts):
    df = facts.filter("id < 3000").withColumn("weight", col("id") % 5)
    totals = Counter()
    min_ids = {}
    preceding_totals = {}
    for row in sorted(df.collect(), key=lambda row: row.id):
        preceding_totals[row.id, row.key] = totals[row.key]
        totals[row.key] += row.weight
        min_ids.setdefault(row.key, row.id)
    expected = [
        (row_id, preceding_total, totals[key], min_ids[key])
        for (row_id, key), preceding_total in preceding_totals.items()
    ]
    assert (
        collect_sorted_tuples(
            ranking.with_running_total(df, ["key"], "id", "weight"),
            "id",
            "before",
            "total",
            "lowest",
        )
        == expected
    )


def test_repeat_rows_numbers_copies_for_large_counts(spark):
    repeated_df = ranking.repeat_rows(
        create_local_dataframe(spark, [(1,), (100_000,), (250_001,)], "n bigint"), "n"
    )
    summary_df = repeated_df.groupBy("n").agg(
        count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert collect_sorted_tuples(summary_df) == [
        (n, n, n, 1, n) for n in (1, 100_000, 250_001)
    ]


def test_describe_matches_numpy_for_large_offsets_and_ties(wide_spark):
    rng = random.Random(2)
    columns = {
        "far": [10**12 + rng.randrange(1000) for _ in range(500)],
        "tied": rng.choices([0, 0, 0, 1, 9], k=500),
    }
    df = create_local_dataframe(
        wide_spark,
        [*zip(*columns.values(), strict=True), (None, None)],
        "far bigint, tied bigint",
    )
    for name, *actual in collect_sorted_tuples(summaries.describe(df, list(columns))):
        values = np.array(columns[name])
        expected = [
            500,
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert actual == pytest.approx(expected, rel=1e-12)


def test_summaries_include_all_null_and_empty_columns(spark):
    df = create_local_dataframe(spark, [(4, None)], "one bigint, none bigint")
    assert collect_sorted_tuples(summaries.describe(df, df.columns)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 4, None, *[4] * 5),
    ]
    assert collect_sorted_tuples(
        summaries.box_stats(df.filter("one < 0"), ["one"])
    ) == [("one", 0, *[None] * 5, 0)]


def test_whiskers_end_at_observed_values_clamped_to_quartiles(spark):
    df = create_local_dataframe(
        spark,
        zip([1, 2, 3, 4, 7, 100], [0, 0, 0, 8, None, None], strict=True),
        "a bigint, b bigint",
    )
    actual = collect_sorted_tuples(summaries.box_stats(df, ["a", "b"]))
    assert actual == [("a", 6, 2.25, 3.5, 6.25, 1, 7, 1), ("b", 4, 0, 0, 2, 0, 2, 1)]


def test_quantile_bins_are_right_inclusive_and_reject_duplicate_edges(spark):
    binned_df = summaries.with_quantile_bins(
        create_local_dataframe(spark, zip([0, 1, 2, 2, 4, 5, 6, 10, 20]), "x bigint"),
        "x",
        4,
    )
    assert [row[1] for row in collect_sorted_tuples(binned_df)] == [
        1,
        1,
        1,
        1,
        2,
        3,
        3,
        4,
        4,
    ]
    assert collect_sorted_tuples(binned_df.drop("x").distinct()) == [
        (1, 0, 2),
        (2, 2, 4),
        (3, 4, 6),
        (4, 6, 20),
    ]
    with pytest.raises(ValueError, match="too many equal values"):
        summaries.with_quantile_bins(
            create_local_dataframe(spark, zip([0, 0, 0, 0, 1, 2]), "x bigint"), "x", 4
        )


def test_histogram_bins_are_exact_beyond_double_precision(spark):
    low, high = -(2**63), 2**63 - 1
    edge = low + (high - low) // 3
    values = [low, edge - 1, edge, high]
    df = create_local_dataframe(
        spark,
        [(value, 5, None) for value in values],
        "wide bigint, flat bigint, none bigint",
    )
    histograms_df = summaries.build_histograms(df, {"wide": 3, "flat": 2, "none": 4})
    expected_counts = Counter(
        min(int(Fraction(value - low, high - low) * 3), 2) for value in values
    )
    assert collect_sorted_tuples(
        histograms_df.filter("column_name = 'wide'"), "bin", "frequency"
    ) == sorted(expected_counts.items())
    assert collect_sorted_tuples(histograms_df.filter("column_name != 'wide'")) == [
        ("flat", 0, 4.5, 5, 0),
        ("flat", 1, 5, 5.5, 4),
    ]


def test_samples_have_exact_size_regardless_of_partitioning(facts):
    df = facts.selectExpr(
        "id", "CASE WHEN key = 7 THEN 'hot' WHEN id IN (2, 4) THEN 'rare' END AS kind"
    )
    sampled_rows = collect_sorted_tuples(
        sample_per_group(df, "id", 50, 42, ["kind"]), "kind", "draw", "id", "population"
    )
    sample_sizes = Counter(
        (kind, population) for kind, _, _, population in sampled_rows
    )
    assert sample_sizes == {
        (kind, n): min(n, 50) for kind, n in df.groupBy("kind").count().collect()
    }
    assert sampled_rows == collect_sorted_tuples(
        sample_per_group(df.repartition(5), "id", 50, 42, ["kind"]),
        "kind",
        "draw",
        "id",
        "population",
    )
    assert [
        draw
        for (draw,) in collect_sorted_tuples(
            sample_per_group(df, "id", 2000, 1), "draw"
        )
    ] == list(range(1, 2001))


def test_hash_uniform_is_unbiased_across_seeds(spark):
    uniform_values = np.array(
        spark.range(4)
        .select(array(*[hash_uniform("id", seed) for seed in range(200)]))
        .collect()
    )
    assert np.bincount(uniform_values[:, 0].argmin(axis=0)).min() >= 30


def test_count_duplicates_treats_null_as_one_key(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (None, None), (None, None), (None, "b")]
    df = create_local_dataframe(spark, rows, "k int, v string")
    assert collect_sorted_tuples(quality.count_duplicates(df, "k")) == [(6, 2, 1, 4)]
    assert collect_sorted_tuples(quality.count_duplicates(df.filter("k < 0"), "k")) == [
        (0, 0, 0, 0)
    ]
    assert collect_sorted_tuples(quality.count_nulls(df)) == [
        ("k", 6, 3, 3),
        ("v", 6, 2, 3),
    ]
