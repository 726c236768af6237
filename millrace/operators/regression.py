"""Single-pass ordinary least squares regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import quote_identifier


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with weights keyed by column name. The intercept is None if there were no training rows."""

    weights: dict[str, float]
    intercept: float | None
    training_rows: int

    def estimate(self) -> Column:
        """Return a column expression for the predicted value."""
        terms = (
            F.col(quote_identifier(name)) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))


def fit_least_squares(
    df: DataFrame, target_col: str, feature_cols: Sequence[str]
) -> LinearFit:
    """Regress ``target_col`` on ``feature_cols`` with an intercept, skipping rows with a null in any of these columns.

    Spark aggregates the means and covariances, and NumPy solves the resulting small system. The solution is exact even
    for constant or collinear features, where MLlib falls back to an iterative solver.
    """
    columns = [quote_identifier(name) for name in (*feature_cols, target_col)]
    upper_indices = np.triu_indices(len(columns))
    moments = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*) AS training_rows",
            f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in zip(*upper_indices))}) AS covariances",
        )
        .first()
    )
    if not moments.training_rows:
        return LinearFit({}, None, 0)
    covariance = np.empty((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
    stddev = np.sqrt(np.diag(covariance)[:-1])
    stddev[stddev == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    weights = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / stddev, rcond=1e-13)[0]
        / stddev
    )
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    return LinearFit(
        dict(zip(feature_cols, weights.tolist())),
        float(intercept),
        moments.training_rows,
    )
