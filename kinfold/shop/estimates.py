"""Estimates and predictions for planning the shop's runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.messages import distinct_events
from kinfold.functions.rows import union_all
from kinfold.learning import dormancy, durations, suggestions
from kinfold.operators import bloom, estimates, sketches
from kinfold.shop.schema import BUSINESS_TABLES, Shop, key_by_referenceid

# Train/test cutoff: models are trained on data before this year and evaluated on the rest.
TRIAL_YEAR = 2024


def approx_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows per table would be moved by archiving retail customers."""
    shop = Shop(spark, data_dir)
    retail_seed = shop.seed("customers", "segment", "retail")
    return estimates.approx_impact(shop.tables, shop.relations, retail_seed)


def approx_relation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts for each side of every relation and for their intersection."""
    shop = Shop(spark, data_dir)
    return key_by_referenceid(
        sketches.approx_relation_keys(shop.tables, shop.relations)
    )


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of child rows per parent key for every relation."""
    shop = Shop(spark, data_dir)
    return key_by_referenceid(
        sketches.approx_fanout_quantiles(shop.tables, shop.relations)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that account for at least 0.5% of a relation's child rows."""
    shop = Shop(spark, data_dir)
    return key_by_referenceid(sketches.approx_hot_keys(shop.tables, shop.relations))


def approx_archive_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly archived orders that have live order lines, using only a persisted Bloom filter."""
    shop = Shop(spark, data_dir)
    bloom_filter = bloom.build_bloom_filter(shop.read("archived_orders"), "orderid")
    stored_filter = shop.store("summaries").put("archived_orderids", bloom_filter)
    orders_df = (
        shop.read("orderdetails").groupBy("orderid").agg(F.count("*").alias("n_lines"))
    )
    return bloom.might_contain(stored_filter, orders_df, "orderid")


def predict_copy_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist a model, then return predicted and actual copy durations from `TRIAL_YEAR` on."""
    shop = Shop(spark, data_dir)
    copy_events_df = distinct_events(shop.read("run_messages"), "copied")
    is_training = F.year("loggedat") < TRIAL_YEAR
    model = shop.store("models").put(
        "durations", durations.fit_durations(copy_events_df.filter(is_training))
    )
    return durations.predict_durations(
        model, copy_events_df.filter(~is_training)
    ).select(
        "logid", "table_name", "n_rows", F.col("ms").alias("actual_ms"), "predicted_ms"
    )


def predict_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist a model, then score each customer's probability of not ordering in `TRIAL_YEAR`.

    The result includes the actual outcome alongside the score.
    """
    shop = Shop(spark, data_dir)
    orders_df = union_all(
        shop.read(table).select("orderid", "customerid", "orderedat")
        for table in ("customer_orders", "archived_orders")
    )
    events_df = scratch.save(
        orders_df.dropna().distinct().drop("orderid").toDF("owner", "at")
    ).rows
    as_of = date(TRIAL_YEAR, 1, 1)
    horizon_days = (date(TRIAL_YEAR + 1, 1, 1) - as_of).days
    model = shop.store("models").put(
        "dormancy", dormancy.fit_dormancy(events_df, as_of, horizon_days)
    )
    scored_df = dormancy.score_dormancy(
        model, dormancy.build_activity_features(events_df, as_of, horizon_days)
    )
    return scored_df.toDF(
        "customerid", "n_orders", "last_orderedat", "dormant", "score"
    )


def suggest_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest entries for relations that appear to be missing from the manually maintained catalogue."""
    shop = Shop(spark, data_dir, (*BUSINESS_TABLES, "archived_orders", "key_lists"))
    declared_relations = [*shop.relations, *shop.catalogue.self_relations]
    return suggestions.suggest_relations(shop.tables, declared_relations)
