import math

import numpy as np
import pytest

from pollscope.operators.normality import shapiro_wilk
from pollscope.operators.significance import kruskal_wallis, levene
from pollscope.reports import friends
from pollscope.session import create_local_dataframe
from pollscope.statements import get_statement
from tests import brute_force
from tests.support import run_sql, collect_sorted_tuples

GROUPS = [[1, 2, 2, 3], [3, 4, 4, 5], [6, 7, 8, 8]]


@pytest.fixture
def grouped(wide_spark):
    rows = [
        (g, x, x**3, 7, g + i % 2)
        for g, values in enumerate(GROUPS)
        for i, x in enumerate(values)
    ]
    null_rows = [(None, 1, 1, 1, 1), (0, None, None, None, None)]
    return create_local_dataframe(
        wide_spark,
        rows + null_rows,
        "g int, x int, cubed int, constant int, even_spread int",
    )


@pytest.fixture(scope="module")
def quartiles(each_source):
    users = run_sql(get_statement("quartile_users"), each_source).to_pandas()
    groups = [group for _, group in users.groupby("quartile")]
    return {
        metric: [group[metric].to_numpy() for group in groups]
        for metric in friends.TESTED_METRICS
    }


def test_kruskal_wallis_corrects_for_ties_and_depends_only_on_ranks(grouped):
    constant, cubed, baseline = collect_sorted_tuples(
        kruskal_wallis(grouped, "g", ["x", "cubed", "constant"])
    )
    assert baseline[1:] == pytest.approx(
        (12, 3, 9.683511, math.exp(-9.683511 / 2), True), rel=1e-6
    )
    assert cubed[1:] == pytest.approx(baseline[1:])
    assert constant == ("constant", 12, 3, None, None, None)


def test_levene_is_null_when_absolute_deviations_have_zero_variance(grouped):
    constant, even_spread, baseline = collect_sorted_tuples(
        levene(grouped, "g", ["x", "constant", "even_spread"])
    )
    assert baseline[1:] == pytest.approx(
        (12, 3, 3 / 11, (1 + 2 * 3 / 11 / 9) ** -4.5, False)
    )
    assert constant[3:] == even_spread[3:] == (None, None, None)


def test_shapiro_wilk_matches_published_and_exact_values(spark):
    samples = {
        "constant": [4] * 20,
        "three": [1, 2, 4],
        "two": [1, 2, None],
        # The weights of eleven men in Shapiro and Wilk (1965).
        "weights": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
    }
    samples_df = create_local_dataframe(
        spark,
        [(name, x) for name, values in samples.items() for x in values],
        "g string, x int",
    )
    constant, three, two, weights = (
        row[2:] for row in collect_sorted_tuples(shapiro_wilk(samples_df, ["x"], ["g"]))
    )
    assert constant == (20, 1, 1)
    assert three == pytest.approx((3, 27 / 28, 0.6369), abs=1e-4)
    assert two == (2, None, None)
    assert weights == pytest.approx((11, 0.7888, 0.0067), abs=1e-4)


def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, sample, x)
        for n in (4, 5, 8, 12, 60)
        for sample in range(600)
        for x in rng.normal(size=n)
    ]
    samples_df = create_local_dataframe(spark, rows, "size int, sample int, x double")
    results = shapiro_wilk(samples_df, ["x"], ["size", "sample"]).toPandas()
    for _, p_values in results.groupby("size").p_value:
        assert np.abs(np.sort(p_values) - np.linspace(0, 1, 600)).max() < 0.07


@pytest.mark.parametrize(
    "query, statistic",
    [
        (friends.quartile_kruskal, brute_force.kruskal_h),
        (friends.quartile_levene, brute_force.levene_w),
    ],
)
def test_quartile_comparisons_match_brute_force(
    spark, each_source, quartiles, query, statistic
):
    actual = {
        row.metric: (row.n, row.k, row.statistic)
        for row in query(spark, each_source).collect()
    }
    assert actual == {
        metric: (sum(map(len, groups)), 4, pytest.approx(statistic(groups), rel=1e-9))
        for metric, groups in quartiles.items()
    }


def test_quartile_normality_matches_brute_force(spark, each_source, quartiles):
    actual = {
        (row.metric, row.quartile): row
        for row in friends.quartile_normality(spark, each_source).collect()
    }
    assert len(actual) == 20
    for (metric, quartile), row in actual.items():
        values = quartiles[metric][quartile - 1]
        assert (row.n, row.w) == (
            len(values),
            pytest.approx(brute_force.shapiro_w(values)),
        )
        assert row.is_non_normal and row.any_non_normal
