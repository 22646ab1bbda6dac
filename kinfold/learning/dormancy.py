"""Predict which customers will stay inactive, based on historical activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.learning.logistic import fit_logistic, predict_probability

FEATURES = ("silence", "events", "span", "missed_gaps", "last_quarter", "last_year")


def build_activity_features(
    events_df: DataFrame, as_of: date, horizon_days: int = 365
) -> DataFrame:
    """Aggregate events (`owner`, `at`) into features for each `owner` active before `as_of`.

    Returns `n_events`, `last_at`, the `FEATURES` and the `dormant` label, which is true if no event
    occurs within the horizon. Only the label uses events on or after `as_of`.
    """
    days_ago = F.datediff(F.lit(as_of), F.col("at").cast("date"))
    is_past = days_ago > 0

    def log_count_within(days: int) -> Column:
        return F.log1p(F.count_if(is_past & (days_ago <= days)))

    n_events = F.count_if(is_past)
    days_since_last = F.min(F.when(is_past, days_ago))
    days_since_first = F.max(days_ago)
    # Smooth with one extra 30-day gap so the mean gap is defined for owners with a single event.
    mean_gap = (days_since_first - days_since_last + 30) / F.greatest(
        n_events, F.lit(1)
    )
    features_df = events_df.groupBy("owner").agg(
        n_events.alias("n_events"),
        F.max(F.when(is_past, F.col("at"))).alias("last_at"),
        (F.count_if(~is_past & (days_ago > -horizon_days)) == 0).alias("dormant"),
        F.log1p(days_since_last).alias("silence"),
        F.log1p(n_events).alias("events"),
        F.log1p(days_since_first - days_since_last).alias("span"),
        F.log1p(days_since_last / mean_gap).alias("missed_gaps"),
        log_count_within(91).alias("last_quarter"),
        log_count_within(365).alias("last_year"),
    )
    return features_df.filter(F.col("n_events") > 0)


def fit_dormancy(
    events_df: DataFrame, as_of: date, horizon_days: int = 365
) -> DataFrame:
    """Fit the dormancy model on features from one horizon before `as_of`, so the labels are known."""
    history_df = events_df.filter(F.col("at").cast("date") < F.lit(as_of))
    training_df = build_activity_features(
        history_df, as_of - timedelta(horizon_days), horizon_days
    ).select(F.col("dormant").cast("double").alias("label"), *FEATURES)
    # One neutral example per class acts as a weak prior, so training does not fail on a short history.
    prior_df = events_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in FEATURES)
    )
    with scratch.scope():
        training_df = scratch.save(training_df.union(prior_df)).rows
        return fit_logistic(training_df, FEATURES, regParam=0.001, maxIter=30, tol=1e-5)


def score_dormancy(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Replace the `FEATURES` from `build_activity_features` with `score`, the dormancy probability."""
    return features_df.withColumn("score", F.round(predict_probability(model), 6)).drop(
        *FEATURES
    )
