"""Approximate and machine learning queries, which have no exact SQL equivalent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.gold import add_activity_sketches
from smeltery.learning.anomalies import detect_load_anomalies
from smeltery.learning.churn import predict_churn
from smeltery.learning.country_fill import predict_countries
from smeltery.learning.duplicates import score_duplicate_pairs
from smeltery.learning.rules import propose_rules
from smeltery.learning.segments import segment_customers_by_usage
from smeltery.operators.sketches import compute_balanced_ranges, find_frequent_values
from smeltery.plans import inputs
from smeltery.reports import estimates
from smeltery.sources.files import read_dataset


def approx_country_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and email counts per country without building silver."""
    return estimates.estimate_distinct_counts_by_country(
        inputs.bronze_rows(spark, data_dir)
    )


def approx_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32 balanced id ranges for partitioned reads of the source."""
    return compute_balanced_ranges(
        inputs.source_rows(spark, data_dir), "id", offset=0, parts=32
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, emails and countries that account for at least 1% of bronze rows."""
    hot_keys_df = find_frequent_values(
        inputs.bronze_rows(spark, data_dir), ["id", "email", "country"], 0.01
    )
    return hot_keys_df.toDF("column_name", "key_value", "approx_rows")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time active customers from stored daily sketches."""
    sketches_df = add_activity_sketches(
        inputs.create_empty_lake(spark), inputs.read_usage_events(spark, data_dir)
    )
    return estimates.estimate_active_customers(sketches_df)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of usage event arrival lag."""
    return estimates.estimate_arrival_lag(inputs.read_usage_events(spark, data_dir))


def learned_duplicate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account pair under review belongs to the same person."""
    reviews_df = read_dataset(spark, data_dir, "match_reviews")
    return score_duplicate_pairs(reviews_df, inputs.source_rows(spark, data_dir))


def learned_country_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute customer countries that are missing, not in the lookup table or held out."""
    countries_df = read_dataset(spark, data_dir, "countries")
    return predict_countries(inputs.source_rows(spark, data_dir), countries_df)


def learned_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of churn (no usage in the 30 days from 2025-06-01)."""
    return predict_churn(
        inputs.read_usage_events(spark, data_dir), cutoff=datetime(2025, 6, 1)
    )


def learned_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by usage."""
    return segment_customers_by_usage(inputs.read_usage_events(spark, data_dir))


def learned_ingest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily load metrics with their baselines and flag anomalies."""
    audit_log_df = read_dataset(spark, data_dir, "ingest_logs")
    return detect_load_anomalies(audit_log_df, inputs.bronze_rows(spark, data_dir))


def learned_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose data quality rules for bronze, each with its failure rate on held-out rows."""
    return propose_rules(inputs.bronze_rows(spark, data_dir))
