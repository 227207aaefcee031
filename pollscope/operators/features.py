"""Feature preparation for clustering: one-hot encoding, standardisation and PCA."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    expr,
    lit,
    transform,
    zip_with,
)

from pollscope.functions import ColumnOrName, as_column, alias_columns
from pollscope.functions.numbers import settled
from pollscope.functions.vectors import array_literal, dot

_MAGNITUDE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class StandardizedFeatures:
    """A DataFrame with a standardised ``vector`` array column, plus the feature names and covariance matrix."""

    rows: DataFrame
    names: list[str]
    covariance: np.ndarray


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA ``loadings`` (one row per component) and explained variance ratios, in descending order of variance."""

    loadings: list[list[float]]
    explained: list[float]

    def project(self, df: DataFrame) -> DataFrame:
        """Replace each row's centred ``vector`` with its principal component scores."""
        return df.withColumn(
            "vector",
            array(
                *(
                    dot("vector", array_literal(component))
                    for component in self.loadings
                )
            ),
        )


def _compute_moments(
    df: DataFrame, feature_exprs: Sequence[str], category: Column
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the category levels, and the mean and covariance of the features followed by one indicator per level.

    Indicators are constant within a level, so a single aggregation of the numeric features by level is sufficient.
    """
    upper_indices = np.triu_indices(len(feature_exprs))
    agg_exprs = [
        [f"{function}({x})" for x in feature_exprs]
        for function in ("min", "max", "avg")
    ]
    agg_exprs.append(
        [
            f"covar_pop({feature_exprs[i]}, {feature_exprs[j]})"
            for i, j in zip(*upper_indices, strict=True)
        ]
    )
    groups = df.groupBy(category).agg(
        count("*"), *(expr(f"array({', '.join(exprs)})") for exprs in agg_exprs)
    )
    groups = sorted(groups.collect(), key=lambda group: (group[0] is None, group[0]))
    if not groups:
        return (
            [],
            np.zeros(len(feature_exprs)),
            np.zeros((len(feature_exprs), len(feature_exprs))),
        )
    levels, counts, minima, maxima, means, within_group_cov = zip(*groups, strict=True)
    levels, weights = [level for level in levels if level is not None], np.array(
        counts
    ) / sum(counts)
    indicators = np.eye(len(groups), len(levels))
    group_means = np.hstack([means, indicators])
    deviations = group_means - weights @ group_means
    upper_cov = np.triu(deviations.T * weights @ deviations)
    upper_cov[upper_indices] += weights @ np.array(within_group_cov)
    has_variance = np.hstack([minima, indicators]).min(axis=0) < np.hstack(
        [maxima, indicators]
    ).max(axis=0)
    return (
        levels,
        weights @ group_means,
        (upper_cov + np.triu(upper_cov, 1).T) * np.outer(has_variance, has_variance),
    )


def standardize(
    df: DataFrame,
    features: Mapping[str, ColumnOrName],
    log: bool = False,
    indicators_of: str | None = None,
) -> StandardizedFeatures:
    """Scale features to zero mean and unit population standard deviation. Constant features become 0.

    Features must not be null. If ``log`` is set, ``log1p`` is applied before scaling.
    ``indicators_of`` one-hot encodes a string column as ``<column>_<value>`` features, with no cardinality limit and
    null encoded as all zeros. Indicators are binary, so their standardised values do not depend on ``log``.
    """
    assembled_df = df.withColumn("vector", array(*map(as_column, features.values())))
    feature_exprs = [
        f"{'log1p' if log else 'double'}(vector[{index}])"
        for index in range(len(features))
    ]
    category = col(indicators_of) if indicators_of else lit(None).cast("string")
    levels, means, covariance = _compute_moments(assembled_df, feature_exprs, category)
    scales = np.array(
        [variance**-0.5 if variance > 0 else 0.0 for variance in covariance.diagonal()]
    )

    indicators = transform(
        array_literal(levels, "string"),
        lambda level: level.eqNullSafe(category).cast("double"),
    )
    vector = concat(expr(f"array({', '.join(feature_exprs)})"), indicators)
    scaling_params = arrays_zip(
        *alias_columns(
            mean=array_literal(map(settled, means)),
            scale=array_literal(map(settled, scales)),
        )
    )
    scaled_df = assembled_df.withColumn(
        "vector",
        zip_with(
            vector,
            scaling_params,
            lambda x, params: (x - params["mean"]) * params["scale"] + 0.0,
        ),
    )
    names = [*features, *(f"{indicators_of}_{level}" for level in levels)]
    return StandardizedFeatures(
        scaled_df, names, np.round(covariance * np.outer(scales, scales), 12)
    )


def _normalise_sign(loadings: np.ndarray, names: Sequence[str]) -> list[float]:
    """Orient a component so its largest-magnitude loading is positive, breaking ties by ascending feature name."""
    max_indices = np.flatnonzero(
        np.abs(loadings) >= np.abs(loadings).max() - _MAGNITUDE_TOLERANCE
    )
    sign = np.sign(loadings[min(max_indices, key=names.__getitem__)])
    return (np.round(sign * loadings, 12) + 0.0).tolist()


def fit_pca(features: StandardizedFeatures, num_components: int) -> PrincipalComponents:
    """Compute the top ``num_components`` principal components of the standardised features."""
    if not features.covariance.any():
        raise ValueError(
            "All features are constant, so they have no principal components."
        )
    variances, eigenvectors = np.linalg.eigh(features.covariance)
    return PrincipalComponents(
        [
            _normalise_sign(eigenvector, features.names)
            for eigenvector in eigenvectors.T[::-1][:num_components]
        ],
        [
            settled(max(variance, 0.0) / variances.sum())
            for variance in variances[::-1][:num_components]
        ],
    )
