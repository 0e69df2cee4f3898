"""Queries that build the gold-layer business aggregates."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.gold import rebuild_gold, update_gold
from smeltery.jobs.silver import apply_changes, rebuild_silver
from smeltery.plans import inputs
from smeltery.plans.inputs import DISTINCT_EVENTS_SQL, SILVER_SQL, VERSIONS_SQL
from smeltery.plans.silver import CHANGED_SILVER_SQL
from smeltery.plans.steps import CUSTOMERS_BY_COUNTRY_SQL, NULL_EMAIL_ROWS_SQL
from smeltery.reports import countries, usage
from smeltery.sources.files import read_dataset
from smeltery.sources.lake import GOLD


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from a stored silver table and return customer counts per country."""
    lake = inputs.create_silver_lake(spark, data_dir)
    rebuild_gold(lake)
    return lake[GOLD].read()


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the change feed to gold and return customers gained and lost per country."""
    lake = inputs.create_silver_lake(spark, data_dir)
    rebuild_gold(lake)
    apply_changes(lake, inputs.read_change_feed(spark, data_dir))
    return update_gold(lake)


COUNTRY_MOVEMENTS_SQL = f"""
    SELECT country, count(*) FILTER (was_in) AS customers_before,
        count(*) FILTER (NOT was_in) AS gained, count(*) FILTER (NOT is_in) AS lost,
        count(*) FILTER (is_in) AS customers_after
    FROM (SELECT id, country, bool_or(NOT later) AS was_in, bool_or(later) AS is_in
          FROM (SELECT *, false AS later FROM ({SILVER_SQL})
                UNION ALL SELECT *, true FROM ({CHANGED_SILVER_SQL}))
          GROUP BY id, country)
    GROUP BY country"""

_ROWS_PER_LAYER_SELECT = """
    SELECT raw.country, bronze_rows, coalesce(bad_rows, 0) AS bad_rows,
        coalesce(customers, 0) AS customers
    FROM (SELECT country, count(*) AS bronze_rows FROM bronze_customers GROUP BY country) raw
    LEFT JOIN (SELECT country, count(*) AS bad_rows FROM silver_bad_records GROUP BY country) bad
        ON bad.country IS NOT DISTINCT FROM raw.country
    LEFT JOIN gold_customers_summary gold ON gold.country IS NOT DISTINCT FROM raw.country"""


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows, bad records and customers per country in one SQL query over the lake."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")
    rebuild_silver(lake)
    rebuild_gold(lake)
    return lake.sql(_ROWS_PER_LAYER_SELECT)


ROWS_PER_LAYER_SQL = f"""
    WITH silver_bad_records AS ({NULL_EMAIL_ROWS_SQL}),
    gold_customers_summary AS ({CUSTOMERS_BY_COUNTRY_SQL}) {_ROWS_PER_LAYER_SELECT}"""


def gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current customers with their country name and region."""
    enriched_df = countries.enriched_customers(
        *_read_silver_and_countries(spark, data_dir)
    )
    return inputs.write_and_read_back("gold/customers_enriched", enriched_df)


ENRICHED_CUSTOMERS_SQL = (
    f"SELECT * FROM ({SILVER_SQL}) LEFT JOIN countries USING (country)"
)


def gold_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by customer count within each region, with share and running total."""
    ranking_df = countries.country_ranking(*_read_silver_and_countries(spark, data_dir))
    return inputs.write_and_read_back("gold/country_ranking", ranking_df)


COUNTRY_RANKING_SQL = f"""
    SELECT region_name, country, customers,
        rank() OVER (PARTITION BY region_name ORDER BY customers DESC) AS country_rank,
        customers / sum(customers) OVER (PARTITION BY region_name) AS share,
        (sum(customers) OVER (PARTITION BY region_name
            ORDER BY customers DESC, country NULLS FIRST))::BIGINT AS running_customers
    FROM ({CUSTOMERS_BY_COUNTRY_SQL}) LEFT JOIN countries USING (country)"""


def gold_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer counts and email coverage by country, by region and overall."""
    rollup_df = countries.region_rollup(*_read_silver_and_countries(spark, data_dir))
    return inputs.write_and_read_back("gold/region_rollup", rollup_df)


REGION_ROLLUP_SQL = f"""
    SELECT CASE grouping(region_name, country)
            WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
        region_name, country, count(*) AS customers, count(email) AS with_email,
        count(DISTINCT email) AS distinct_emails
    FROM ({ENRICHED_CUSTOMERS_SQL}) GROUP BY ROLLUP (region_name, country)"""


def gold_month_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country as of each month end."""
    counts_df = countries.month_end_customers(inputs.bronze_rows(spark, data_dir))
    return inputs.write_and_read_back("gold/month_end_customers", counts_df)


MONTH_END_CUSTOMERS_SQL = f"""
    WITH versions AS ({VERSIONS_SQL})
    SELECT month_start, country, count(*) AS customers
    FROM (SELECT month_start, country
          FROM (SELECT DISTINCT date_trunc('month', updated_at)::DATE AS month_start FROM versions)
          JOIN versions ON updated_at < month_start + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY month_start, id ORDER BY updated_at DESC) = 1)
    GROUP BY month_start, country"""


def gold_country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count country transitions between consecutive customer versions."""
    return countries.country_moves(inputs.bronze_rows(spark, data_dir))


COUNTRY_MOVES_SQL = f"""
    SELECT from_country, to_country, count(*) AS moves, count(DISTINCT id) AS customers
    FROM (SELECT id, country AS to_country,
              lag(country) OVER (PARTITION BY id ORDER BY updated_at) AS from_country
          FROM ({VERSIONS_SQL}) WHERE country IS NOT NULL)
    WHERE from_country <> to_country GROUP BY from_country, to_country"""


def gold_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, distinct customers and billed cents per country."""
    totals_df = usage.usage_by_country(*_read_events_and_silver(spark, data_dir))
    return inputs.write_and_read_back("gold/usage_by_country", totals_df)


USAGE_BY_COUNTRY_SQL = f"""
    SELECT country, count(*) AS events, count(DISTINCT customer_id) AS customers,
        coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
    FROM ({DISTINCT_EVENTS_SQL}) LEFT JOIN ({SILVER_SQL}) ON id = customer_id GROUP BY country"""


def gold_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by billed usage in each country."""
    return usage.top_customers(*_read_events_and_silver(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
    SELECT country,
        (row_number() OVER (PARTITION BY country ORDER BY total_cents DESC, id))::INTEGER AS place,
        id, name, events, total_cents
    FROM (SELECT country, id, name, count(*) AS events,
              coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
          FROM ({DISTINCT_EVENTS_SQL}) JOIN ({SILVER_SQL}) ON id = customer_id GROUP BY ALL)
    QUALIFY place <= 10"""


def gold_usage_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usage event to its customer's country as of the event time."""
    events_df = inputs.read_usage_events(spark, data_dir)
    bronze_df = inputs.bronze_rows(spark, data_dir)
    return usage.attributed_events(events_df, bronze_df)


ATTRIBUTED_EVENTS_SQL = f"""
    SELECT event_id, customer_id, occurred_at, amount_cents, country, updated_at AS version_at
    FROM ({DISTINCT_EVENTS_SQL})
    LEFT JOIN (SELECT *, lead(updated_at, 1, 'infinity') OVER (PARTITION BY id ORDER BY updated_at)
                   AS replaced_at FROM ({VERSIONS_SQL}))
        ON id = customer_id AND updated_at <= occurred_at AND occurred_at < replaced_at"""


def gold_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active customers and new customers per day."""
    return usage.active_customers(inputs.read_usage_events(spark, data_dir))


ACTIVE_CUSTOMERS_SQL = """
    WITH visits AS (
        SELECT DISTINCT customer_id, occurred_at::DATE AS visited,
            min(occurred_at::DATE) OVER (PARTITION BY customer_id) AS first_visit
        FROM usage_events WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL)
    SELECT activity_date,
        count(DISTINCT customer_id) FILTER (visited = activity_date) AS active_1d,
        count(DISTINCT customer_id) FILTER (visited > activity_date - 7) AS active_7d,
        count(DISTINCT customer_id) AS active_28d,
        count(DISTINCT customer_id) FILTER (first_visit = activity_date) AS new_customers
    FROM (SELECT DISTINCT visited AS activity_date FROM visits)
    JOIN visits ON visited BETWEEN activity_date - 27 AND activity_date GROUP BY activity_date"""


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate by month."""
    events_df = inputs.read_usage_events(spark, data_dir)
    bronze_df = inputs.bronze_rows(spark, data_dir)
    return usage.cohort_retention(events_df, bronze_df)


COHORT_RETENTION_SQL = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT id, date_trunc('month', min(updated_at))::DATE AS cohort_month
              FROM ({VERSIONS_SQL}) GROUP BY id))
    SELECT cohort_month, date_diff('month', cohort_month, occurred_at)::INTEGER AS months_since,
        cohort_size, count(DISTINCT id) AS active_customers,
        count(DISTINCT id) / cohort_size AS retention
    FROM cohorts JOIN usage_events ON customer_id = id AND occurred_at >= cohort_month
    GROUP BY cohort_month, months_since, cohort_size"""


def _read_silver_and_countries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.silver_rows(spark, data_dir), read_dataset(
        spark, data_dir, "countries"
    )


def _read_events_and_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.read_usage_events(spark, data_dir), inputs.silver_rows(
        spark, data_dir
    )
