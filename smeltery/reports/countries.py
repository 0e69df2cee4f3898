"""Customer reports by country. Country codes are compared exactly, and null is its own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.customers import KEY_COLUMNS, TIE_BREAK_COLUMNS
from smeltery.operators.aggregates import count_by, add_rank_and_share
from smeltery.operators.history import count_keys_at_month_end, find_transitions
from smeltery.operators.joins import join_dimension
from smeltery.sources.files import create_literal_df


def customers_by_country(silver: DataFrame) -> DataFrame:
    """Count the ``customers`` in each country."""
    return count_by(silver, ["country"], "customers")


def enriched_customers(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country and region names to each customer; both are null for unmatched country codes."""
    joined = join_dimension(silver, countries, ["country"])
    return joined.select(*silver.columns, "country_name", "region_name")


def country_ranking(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank countries within each region by customer count, with their share and a running total."""
    counts = customers_by_country(silver).join(countries, "country", "left")
    return add_rank_and_share(counts, "region_name", "country", "customers").select(
        "region_name",
        "country",
        "customers",
        F.col("rank").alias("country_rank"),
        "share",
        F.col("running_total").alias("running_customers"),
    )


def region_rollup(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up customer counts and email coverage by ``grain``: 'country', 'region' and 'total'."""
    grain = F.array(*map(F.lit, ["country", "region", None, "total"]))[
        F.grouping_id().cast("int")
    ]
    measures = {
        "customers": F.count("*"),
        "with_email": F.count("email"),
        "distinct_emails": F.count_distinct("email"),
    }
    rollup = (
        enriched_customers(silver, countries)
        .rollup("region_name", "country")
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in measures.items())
        )
    )
    # A rollup emits no grand total for empty input, so add a zero row.
    zero_total = create_literal_df(
        silver.sparkSession, [(None, None, "total", 0, 0, 0)], rollup.schema
    )
    grouped = rollup.unionByName(zero_total).groupBy("grain", "region_name", "country")
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


def month_end_customers(bronze: DataFrame) -> DataFrame:
    """Compute ``customers_by_country`` as of each month end from the versions in bronze."""
    counts = count_keys_at_month_end(
        bronze, KEY_COLUMNS, "updated_at", TIE_BREAK_COLUMNS, "country"
    )
    return counts.withColumnRenamed("count", "customers")


def country_moves(bronze: DataFrame) -> DataFrame:
    """Count moves and distinct customers for each pair of origin and destination countries."""
    return (
        find_transitions(
            bronze, KEY_COLUMNS, "updated_at", TIE_BREAK_COLUMNS, "country"
        )
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(*KEY_COLUMNS).alias("customers"),
        )
    )
