"""Ordinary least squares regression computed with a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    weights: Mapping[str, float]
    residual_variance: float
    n_rows: int

    def predict(self) -> Column:
        return sum(
            (col(feature) * weight for feature, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Fit a linear model with an intercept, skipping rows with nulls. Only sums of products are collected.

    MLlib falls back to an iterative solver when features are constant or collinear, as they are on a
    small map. The minimum-norm solution used here gives exact fitted values in those cases too.
    """
    columns = [*features, label]
    complete_rows = df.select([col(name).cast("double") for name in columns]).dropna()
    if not (reference_row := complete_rows.first()):
        return LinearFit(0.0, dict.fromkeys(features, 0.0), 0.0, 0)

    # Shift by a reference row for numerical stability: sums stay small and constant columns become exactly zero.
    shifted_cols = [
        *(col(name) - value for name, value in zip(columns, reference_row)),
        lit(1.0),
    ]
    upper = np.triu_indices(len(shifted_cols))
    gram = np.zeros((len(shifted_cols), len(shifted_cols)))
    gram[upper] = gram.T[upper] = complete_rows.agg(
        *(F.sum(shifted_cols[i] * shifted_cols[j]) for i, j in zip(*upper))
    ).first()
    n_rows = int(gram[-1, -1])
    shifted_means = gram[-1, :-1] / n_rows
    means = shifted_means + reference_row
    covariance = gram[:-1, :-1] / n_rows - np.outer(shifted_means, shifted_means)

    stddev = np.sqrt(np.diag(covariance)[:-1])
    stddev[stddev == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    weights = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / stddev, rcond=1e-12)[0]
        / stddev
    )
    return LinearFit(
        intercept=float(means[-1] - weights @ means[:-1]),
        weights=dict(zip(features, weights.tolist())),
        residual_variance=max(
            float(covariance[-1, -1] - weights @ covariance[:-1, -1]), 0.0
        ),
        n_rows=n_rows,
    )
