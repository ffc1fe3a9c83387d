"""A linear model with nested group intercepts, fitted in one pass over the training data.

Slopes are fitted within groups, so they are not confounded by expensive models being newer. Each
group's intercept is shrunk towards its parent's, and unseen groups fall back to the parent's.
Group statistics stay in a DataFrame regardless of cardinality; only the few sums needed for the
slopes are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, zeroifnull

from forecourt.operators.skew import join_back
from forecourt.sources.scratch import materialize


@dataclass(frozen=True)
class NestedRegression:
    """Model specification and hyperparameters.

    ``priors`` maps each grouping column, from coarsest to finest, to the pseudo-count given to the
    parent group's intercept. ``ridge`` is the L2 penalty on the slopes.
    """

    features: list[str]
    priors: dict[str, float]
    ridge: float

    def fit(self, train_df: DataFrame, target: Column) -> "FittedRegression | None":
        """Fit the model to ``target``, or return ``None`` if there is no training data."""
        num_features = len(self.features)
        variables = [*self.features, "target"]
        scatter_exprs = [
            f"sum({x} * {y}) - sum({x}) * avg({y})"
            for x in self.features
            for y in variables
        ]
        group_stats = materialize(
            train_df.withColumn("target", target)
            .groupBy(*self.priors)
            .agg(
                count("*").alias("examples"),
                *(avg(name).alias(name) for name in variables),
                _sql_array(scatter_exprs).alias("scatter"),
            )
        )
        means, scatter_sums = group_stats.agg(
            _sql_array(
                [f"sum(examples * {name}) / sum(examples)" for name in variables]
            ),
            _sql_array([f"sum(scatter[{i}])" for i in range(len(scatter_exprs))]),
        ).first()
        if means[num_features] is None:
            return None
        moments = np.reshape(scatter_sums, (num_features, num_features + 1))
        slopes = np.linalg.solve(
            moments[:, :num_features] + self.ridge * np.eye(num_features),
            moments[:, num_features],
        )
        terms = (
            float(b) * (col(x) - mean)
            for b, x, mean in zip(slopes, self.features, means)
        )
        return FittedRegression(
            self.priors,
            group_stats,
            sum(terms, lit(means[num_features])),
            means[num_features],
        )


@dataclass(frozen=True)
class FittedRegression:
    """Per-group statistics (``kinds``), global linear predictor (``trend``) and target mean."""

    priors: dict[str, float]
    kinds: DataFrame
    trend: Column
    mean: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        intercept = lit(0.0)
        group_cols = []
        scored_df = df
        for col_name, prior in self.priors.items():
            group_cols = [*group_cols, col_name]
            group_residuals = self.kinds.groupBy(*group_cols).agg(
                F.sum("examples").alias(f"{col_name}_examples"),
                F.sum(col("examples") * (col("target") - self.trend)).alias(
                    f"{col_name}_excess"
                ),
            )
            scored_df = join_back(scored_df, group_residuals, group_cols)
            residual_sum = zeroifnull(f"{col_name}_excess")
            weight = zeroifnull(f"{col_name}_examples")
            intercept = (residual_sum + prior * intercept) / (weight + prior)
        return scored_df.select(
            *df.columns, (self.trend + intercept).alias("prediction")
        )


def _sql_array(expressions: list[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")
