"""Evaluate models on held-out data and check that it does not leak into training."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.jobs.bronze import AUDIT_SCHEMA
from smeltery.jobs.quality import log_violations
from smeltery.learning.anomalies import detect_load_anomalies
from smeltery.learning.churn import predict_churn
from smeltery.learning.country_fill import predict_countries
from smeltery.learning.duplicates import score_duplicate_pairs
from smeltery.learning.rules import propose_rules
from smeltery.learning.segments import segment_customers_by_usage
from smeltery.operators.quality import Rule
from smeltery.plans import estimates, inputs
from smeltery.sources.files import read_dataset
from tests.support import assert_matches_sql, assert_rows_equal, at, create_df


def area_under_curve(labeled_scores):
    positives, negatives = (
        [score for score, label in labeled_scores if label is target]
        for target in (True, False)
    )
    return np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2


def scores(df):
    return {row[0]: row.score for row in df.collect()}


def test_every_pair_has_split_and_score(spark, any_tables):
    scored_df = estimates.learned_duplicate_match(spark, any_tables)
    sql = """SELECT pair_id, CASE WHEN same_person IS NULL THEN 'unreviewed'
        WHEN pair_id % 5 = 0 THEN 'test' ELSE 'train' END AS pair_set FROM match_reviews"""
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), sql, any_tables
    )


def test_duplicate_scores_are_accurate_symmetric_and_independent_of_test_labels(
    spark, sample_tables
):
    reviews_df = read_dataset(spark, sample_tables, "match_reviews")
    accounts_df = inputs.source_rows(spark, sample_tables)
    pair_scores = scores(score_duplicate_pairs(reviews_df, accounts_df))
    test_rows = reviews_df.where("pair_id % 5 = 0").collect()
    assert (
        area_under_curve(
            [(pair_scores[row.pair_id], row.same_person) for row in test_rows]
        )
        > 0.85
    )

    altered_df = reviews_df.selectExpr(
        "pair_id",
        "id_b AS id_a",
        "id_a AS id_b",
        "same_person != (pair_id % 5 = 0) AS same_person",
    )
    assert scores(score_duplicate_pairs(altered_df, accounts_df)) == pytest.approx(
        pair_scores, abs=1e-9
    )
    assert set(
        scores(
            score_duplicate_pairs(reviews_df.where("same_person"), accounts_df)
        ).values()
    ) == {0.5}


def test_every_customer_active_before_cutoff_has_churn_label_and_score(
    spark, any_tables
):
    scored_df = estimates.learned_churn_scores(spark, any_tables)
    sql = """SELECT customer_id, if(customer_id % 5 = 0, 'test', 'train') AS row_set,
            NOT bool_or(occurred_at >= '2025-06-01' AND occurred_at < '2025-07-01') AS churned
        FROM usage_events WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(occurred_at) < '2025-06-01'"""
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), sql, any_tables
    )


def test_churn_scores_are_accurate_and_ignore_test_events_after_cutoff(
    spark, sample_tables
):
    events_df = inputs.read_usage_events(spark, sample_tables)
    cutoff = datetime(2025, 6, 1)
    scored_df = predict_churn(events_df, cutoff)
    test_rows = scored_df.where("row_set = 'test'").select("score", "churned").collect()
    assert area_under_curve(test_rows) > 0.7
    truncated_df = events_df.where("customer_id % 5 != 0 OR occurred_at < '2025-06-01'")
    assert scores(predict_churn(truncated_df, cutoff)) == pytest.approx(
        scores(scored_df), abs=1e-9
    )


def test_every_non_training_account_has_valid_predicted_country(spark, any_tables):
    countries_df = read_dataset(spark, any_tables, "countries").selectExpr(
        "country AS predicted_country"
    )
    predictions_df = estimates.learned_country_fill(spark, any_tables).join(
        countries_df, "predicted_country"
    )
    sql = """SELECT id, if(country_name IS NULL, 'missing', 'test') AS row_set
        FROM source_customers LEFT JOIN countries USING (country)
        WHERE country_name IS NULL OR id % 5 = 0"""
    valid_df = predictions_df.where("confidence BETWEEN 0 AND 1")
    assert_matches_sql(valid_df.select("id", "row_set"), sql, any_tables)


def test_country_predictions_beat_majority_baseline_and_ignore_test_labels(
    spark, sample_tables
):
    accounts_df = inputs.source_rows(spark, sample_tables)
    countries_df = read_dataset(spark, sample_tables, "countries")
    predictions_df = predict_countries(accounts_df, countries_df)
    most_common_country = accounts_df.agg(F.mode("country")).first()[0]
    test_rows = (
        predictions_df.where("row_set = 'test'").join(accounts_df, "id").collect()
    )
    accuracy = np.mean([row.predicted_country == row.country for row in test_rows])
    assert (
        accuracy
        > np.mean([row.country == most_common_country for row in test_rows]) + 0.25
    )

    masked_df = accounts_df.withColumn(
        "country", F.expr("if(id % 5 = 0, NULL, country)")
    )
    assert_rows_equal(
        predict_countries(masked_df, countries_df).drop("row_set"),
        predictions_df.drop("row_set"),
    )
    untrained_predictions_df = predict_countries(
        accounts_df.where("id % 5 = 0"), countries_df
    )
    assert_rows_equal(
        untrained_predictions_df.select("predicted_country", "confidence").distinct(),
        [(None, None)],
    )


def test_every_customer_has_exact_usage_metrics_and_segment(spark, any_tables):
    segmented_df = estimates.learned_usage_segments(spark, any_tables)
    sql = """SELECT customer_id, count(*) AS events,
            count(DISTINCT occurred_at::DATE) AS active_days,
            coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
        FROM (SELECT DISTINCT * FROM usage_events) WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert_matches_sql(
        segmented_df.where("segment BETWEEN 0 AND 4").drop("segment"), sql, any_tables
    )


def test_segments_have_low_within_cluster_variance(spark, sample_tables):
    rows = np.array(estimates.learned_usage_segments(spark, sample_tables).collect())
    features = np.log1p(rows[:, 1:4].clip(0))
    segments = rows[:, 4]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(rows)), segments]
    assert squared_errors.sum() < 0.15 * ((features - features.mean(axis=0)) ** 2).sum()
    assert np.mean(squared_distances.argmin(axis=1) == segments) > 0.9


@pytest.mark.parametrize("customers", [1, 20])
def test_identical_customers_form_single_segment(spark, customers):
    events_df = spark.range(customers).selectExpr(
        "id AS event_id",
        "id AS customer_id",
        "1 AS amount_cents",
        "NULL AS occurred_at",
    )
    assert_rows_equal(
        segment_customers_by_usage(events_df).select("segment").distinct(), [(0,)]
    )


def test_flags_only_injected_anomalies(spark):
    audit_entries = [
        (
            at(day, hours=2).isoformat(),
            day,
            day + 1,
            9000 if day == 20 else 1000 + 7 * day,
        )
        for day in range(1, 61)
        if not 40 <= day < 45
    ]
    bronze_df = spark.range(30_000).selectExpr(
        "id",
        "'n' AS name",
        "id div 500 + 1 AS day",
        "if(pmod(hash(id), 100) < if(day = 10, 30, 4), NULL, 'e') AS email",
        "if(day = 30, 'XX', string(pmod(hash(id, 1), 40))) AS country",
        "TIMESTAMP_NTZ '2024-12-31' + make_dt_interval(day) AS updated_at",
    )
    anomalies_df = detect_load_anomalies(
        create_df(audit_entries, AUDIT_SCHEMA), bronze_df
    ).where("anomalous")
    expected = {
        10: "null_email_rate",
        20: "rows_ingested",
        30: "country_mix_shift",
        45: "hours_since_last_run",
    }
    assert_rows_equal(
        anomalies_df.select(F.dayofyear("load_date"), "metric"), expected.items()
    )


def test_learned_rules_accept_valid_rows_and_flag_invalid_rows(spark, lake):
    # The email addresses and invalid rows are synthetic.
    valid_df = spark.range(20_000).selectExpr(
        "id",
        "concat('user.', id, 'x@mail.example') AS email",
        "elt(int(id % 3) + 1, 'DE', 'FR', \"O'\\\\${x}\") AS country",
    )
    proposals = propose_rules(valid_df).collect()
    assert all(row.holds and row.failure_rate == 0 for row in proposals)
    rules = [Rule(row.rule_name, row.violation) for row in proposals]
    assert log_violations(lake, valid_df, rules) == {}
    invalid_rows = [(-1, "no-at-sign ", None), (1, None, "ZZ")]
    violations = log_violations(
        lake, create_df(invalid_rows, "id long, email string, country string"), rules
    )
    expected = "negative_id misshapen_email padded_email null_email null_country unusual_country"
    assert set(violations) == set(expected.split())


def test_learned_monitors_have_unique_metrics_and_bounded_failure_rates(
    spark, any_tables
):
    metrics = estimates.learned_ingest_anomalies(spark, any_tables).collect()
    assert len({(row.load_date, row.metric) for row in metrics}) == len(metrics)
    rules = estimates.learned_quality_rules(spark, any_tables).collect()
    assert all(row.failure_rate <= min(0.1, row.max_failure_rate) for row in rules)
