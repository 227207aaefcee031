import re
from math import comb

import numpy as np
import pytest

from pollscope.llm import queries
from pollscope.llm.corpus import WORD_PATTERN
from pollscope.llm.mixing import _bisect_quotas, plan_mix, split_quotas
from pollscope.session import create_local_dataframe
from tests.llm.support import collect_sorted_by_id
from tests.support import get_physical_plan, collect_sorted_tuples


def corpus(spark, words_per_source):
    sources = [
        source
        for source, word_count in words_per_source.items()
        for _ in range(word_count // 10)
    ]
    rows = [(doc_id, source, "w " * 10) for doc_id, source in enumerate(sources)]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )


def test_bisect_quotas_follows_multivariate_hypergeometric_distribution(spark):
    trials = 20_000
    quotas_expr = "stack(3, 'a', 2L, 'b', 5L, 'c', 70L) AS (source, blocks)"
    children_df = _bisect_quotas(
        spark.range(1, trials + 1).selectExpr(
            "id AS node", "0L AS first_draw", quotas_expr
        ),
        seed=3,
    )
    left_counts = (
        children_df.where("node % 2 = 0")
        .toPandas()
        .pivot(index="node", columns="source", values="blocks")
        .fillna(0)
    )
    assert set(left_counts.sum(axis=1)) == {38}
    for (a, b, c), observed in left_counts.astype(int).value_counts().items():
        expected = trials * comb(2, a) * comb(5, b) * comb(70, c) / comb(77, 38)
        assert abs(observed - expected) < 4 * expected**0.5


def test_split_quotas_assigns_each_block_once_to_balanced_shards(spark):
    quotas = {"hot": 5_000, None: 333, "rare": 3, "none": 0}
    leaves_df = split_quotas(
        create_local_dataframe(spark, quotas.items(), "source string, quota bigint"),
        4,
        seed=0,
    )
    assert {
        blocks
        for _, blocks in collect_sorted_tuples(leaves_df.groupBy("shard").sum("blocks"))
    } == {333, 334}
    draw_ranges = collect_sorted_tuples(leaves_df, "source", "first_draw", "blocks")
    for source, quota in quotas.items():
        draws = [
            draw
            for range_source, start, blocks in draw_ranges
            if range_source == source
            for draw in range(start, start + blocks)
        ]
        assert draws == list(range(quota))


def test_excess_from_capped_sources_is_redistributed(spark):
    """Redistributing the excess from "B" also caps "é". Uppercase names sort first and null sorts last."""
    mix = plan_mix(
        corpus(spark, {None: 3_000, "é": 1_100, "a": 1_800, "B": 100}),
        (3, 1, 2),
        1.5,
        2,
    )
    assert collect_sorted_tuples(mix.sources) == [
        (None, 3_000, 3, 4_950),
        ("B", 100, 3, 200),
        ("a", 1_800, 1, 1_650),
        ("é", 1_100, 2, 2_200),
    ]
    assert collect_sorted_tuples(mix.documents().groupBy("source").count()) == [
        (None, 495),
        ("B", 20),
        ("a", 165),
        ("é", 220),
    ]


def test_named_weights_support_null_source_and_exclude_unlisted_sources(spark):
    mix = plan_mix(
        corpus(spark, {None: 400, "a": 400, "b": 200}),
        {None: 3, "a": 1, "absent": 9},
        0.4,
    )
    assert collect_sorted_tuples(mix.sources) == [
        (None, 400, 3, 300),
        ("a", 400, 1, 100),
        ("b", 200, 0, 0),
    ]


def test_shards_are_balanced_interleaved_and_independent_of_partitioning(
    spark, wide_spark, tmp_path
):
    sizes = {"hot": 20_000, "small": 4_000, "unwanted": 500}
    weights = {"hot": 1, "small": 1}
    mix = plan_mix(corpus(spark, sizes), weights, 16_000 / 24_500, 3)
    repartitioned_mix = plan_mix(
        corpus(wide_spark, sizes).repartition(5), weights, 16_000 / 24_500, 3
    )
    assert collect_sorted_tuples(mix.draws) == collect_sorted_tuples(
        repartitioned_mix.draws
    )
    mix.write(str(tmp_path / "mix"))
    written = spark.read.parquet(str(tmp_path / "mix")).toPandas()
    assert written.groupby("source").doc_id.nunique().to_dict() == {
        "hot": 800,
        "small": 400,
    }
    for _, shard in written.groupby("shard"):
        assert (
            list(shard.position) == list(range(len(shard))) and 180 < len(shard) < 220
        )
        assert (
            0.38 < (shard.source == "hot").mean() < 0.62
            and (shard.source != shard.source.shift()).mean() > 0.35
        )


def test_sample_corpus_mix_meets_targets_without_python_udfs(
    spark, source_dir, documents
):
    result_df = queries.source_mix(spark, source_dir)
    actual = collect_sorted_by_id(result_df)
    assert list(actual["size"]) == [
        len(re.findall(WORD_PATTERN, text)) for text in documents.text
    ]
    assert set(actual.taken / actual["size"]) == {0, 1, 2}
    by_source = actual.groupby(documents.source)
    assert by_source.target.first().sum() == pytest.approx(1.5 * actual["size"].sum())
    assert np.all(
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    )
    assert abs(by_source.taken.sum() / by_source.target.first() - 1).median() < 0.002
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
