"""Predict table copy durations from past runs.

A copy has a fixed cost and a per-row cost, and its variance grows with its duration. The model is
therefore ln(1 + ms) = intercept + slope * ln(1 + rows / knee), where `knee` is the row count at
which the two costs are equal. It is stored as a DataFrame with one fitted curve per table, plus a
fallback curve with a null `table_name` for unseen tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KNEE_CANDIDATES = tuple(2.0**power for power in range(-3, 22))
# Weight of the pooled statistics in each table's fit, as an equivalent number of observations.
POOLED_WEIGHT = 1.0
MAX_SLOPE = 2.0


def fit_durations(copies_df: DataFrame) -> DataFrame:
    """Fit duration curves to past copies (`table_name`, `n_rows`, `ms`) in a single pass.

    Computes a least-squares fit from sufficient statistics for each candidate knee and keeps the best.
    Each table's statistics are shrunk towards the pooled ones, less so as its sample size grows.
    """
    y = F.log1p("ms")
    size_stats_df = copies_df.groupBy("table_name", "n_rows").agg(
        F.count("*").alias("n"), F.sum(y).alias("y")
    )
    x, n = _size(F.col("knee")), F.col("n")
    moments_df = (
        size_stats_df.withColumn("knee", F.explode(F.lit(list(KNEE_CANDIDATES))))
        .withColumn("table_name", F.explode(F.array("table_name", F.lit(None))))
        .groupBy("table_name", "knee")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * x) / F.sum(n)).alias("x"),
            (F.sum("y") / F.sum(n)).alias("y"),
            (F.sum(n * x * x) / F.sum(n)).alias("xx"),
            (F.sum(x * F.col("y")) / F.sum(n)).alias("xy"),
        )
    )

    def shrink_to_pooled(moment: str) -> Column:
        pooled = F.max(F.when(F.isnull("table_name"), F.col(moment))).over(
            Window.partitionBy("knee")
        )
        return (n * F.col(moment) + POOLED_WEIGHT * pooled) / (n + POOLED_WEIGHT)

    variance = F.col("xx") - F.col("x") * F.col("x")
    covariance = F.col("xy") - F.col("x") * F.col("y")
    unconstrained_slope = F.when(variance > 1e-9 * F.col("xx"), covariance / variance)
    slope = F.least(F.greatest(unconstrained_slope, F.lit(0.0)), F.lit(MAX_SLOPE))
    fit = F.struct(
        (2 * slope * covariance - slope * slope * variance).alias("explained"),
        "knee",
        (F.col("y") - slope * F.col("x")).alias("intercept"),
        slope.alias("slope"),
    )
    return (
        moments_df.withColumns(
            {moment: shrink_to_pooled(moment) for moment in ("x", "y", "xx", "xy")}
        )
        .groupBy("table_name")
        .agg(F.max(fit).alias("fit"))
        .select("table_name", "fit.knee", "fit.intercept", "fit.slope")
    )


def predict_durations(model: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Add `predicted_ms` to planned copies (`table_name`, `n_rows`). An empty model predicts 0."""
    pooled_row = model.filter(F.isnull("table_name")).drop("table_name").first()
    fallback = (
        pooled_row.asDict()
        if pooled_row
        else {"knee": 1.0, "intercept": 0.0, "slope": 0.0}
    )
    estimate = F.expm1(F.col("intercept") + F.col("slope") * _size(F.col("knee")))
    return (
        copies_df.join(model, "table_name", "left")
        .fillna(fallback)
        .withColumn("predicted_ms", F.greatest(estimate, F.lit(0.0)))
        .drop(*fallback)
    )


def _size(knee: Column) -> Column:
    return F.log1p(F.col("n_rows") / knee)
