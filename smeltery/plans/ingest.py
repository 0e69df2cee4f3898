"""Queries that ingest data into bronze and propagate it through to gold."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.jobs import bronze
from smeltery.jobs.refresh import (
    process_pending_runs,
    refresh,
    refresh_all,
    refresh_incrementally,
    get_row_counts,
)
from smeltery.operators.aggregates import merge_totals, count_by
from smeltery.operators.quality import not_null_rule
from smeltery.operators.ranges import get_next_chunk
from smeltery.plans import inputs
from smeltery.plans.inputs import LATEST_PER_ID_SQL, WATERMARK_SQL
from smeltery.plans.steps import BRONZE_SQL, PENDING_ROWS_SQL, SOURCE_SQL
from smeltery.refinement import Refinement
from smeltery.sources.files import read_dataset
from smeltery.sources.lake import BRONZE, GOLD, audit_log_of, bronze_table_name
from smeltery.sources.operational import SourceTable

# Additional operational tables, mapped to their ingest key column.
OTHER_SOURCES = {
    "customer": "c_custkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "events": "event_id",
    "embeddings": "vec_id",
}
# Tables also refined into silver and gold, with their key, time, required, group and amount columns.
REFINED_SOURCES = {
    "orders": (
        ["o_orderkey"],
        "o_orderdate",
        "o_custkey",
        "o_orderstatus",
        "o_totalprice",
    ),
    "lineitem": (
        ["l_orderkey", "l_linenumber"],
        "l_shipdate",
        "l_partkey",
        "l_returnflag",
        "l_extendedprice",
    ),
    "usage_events": (
        ["event_id"],
        "occurred_at",
        "customer_id",
        "event_type",
        "amount_cents",
    ),
}


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the source into an empty lake and return bronze."""
    lake = inputs.create_empty_lake(spark)
    bronze.ingest(lake, inputs.get_customer_source(spark, data_dir))
    return lake[BRONZE].read()


FIRST_LOAD_SQL = f"{SOURCE_SQL} WHERE id > 0"


def bronze_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incrementally from the stored watermark and return the appended rows."""
    lake = inputs.create_ingested_lake(spark, data_dir)
    return bronze.ingest(lake, inputs.get_customer_source(spark, data_dir)).read(lake)


def bronze_ingest_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both new and updated customers and return the appended rows."""
    lake = inputs.create_lake_with_datasets(
        spark, data_dir, "bronze_customers", "ingest_control"
    )
    return bronze.ingest_changes(
        lake, inputs.get_customer_source(spark, data_dir)
    ).read(lake)


CHANGED_ROWS_SQL = f"""
    {SOURCE_SQL} WHERE id > {WATERMARK_SQL}
        OR updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM bronze_customers)"""


def bronze_backfill_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the source rows up to the watermark that are missing from bronze."""
    lake = inputs.create_lake_with_datasets(
        spark, data_dir, "bronze_customers", "ingest_control"
    )
    return bronze.backfill(lake, inputs.get_customer_source(spark, data_dir)).read(lake)


MISSED_ROWS_SQL = f"""
    {SOURCE_SQL} ANTI JOIN bronze_customers USING (id) WHERE id > 0 AND id <= {WATERMARK_SQL}"""


def keyset_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next chunk of source rows after the stored watermark."""
    watermark = inputs.read_exported_watermark(spark, data_dir)
    return get_next_chunk(
        inputs.source_rows(spark, data_dir), "id", watermark, bronze.CHUNK_ROWS
    )


NEXT_CHUNK_SQL = f"{PENDING_ROWS_SQL} ORDER BY id LIMIT {bronze.CHUNK_ROWS}"


def ingest_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log for a full load of the source."""
    audit_table = inputs.create_empty_lake(spark)[audit_log_of("customers")]
    logged_at = inputs.FIXED_NOW + timedelta(milliseconds=250)
    audit_table.append(
        bronze.build_audit_rows(inputs.source_rows(spark, data_dir), "id", 0, logged_at)
    )
    return audit_table.read()


AUDIT_LOG_SQL = """
    SELECT '2025-07-01T00:00:00.250000' AS ts,
        lag(max(id), 1, 0) OVER (ORDER BY chunk) AS start_offset,
        max(id) AS end_offset, count(*) AS row_count
    FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 1000 AS chunk
          FROM source_customers WHERE id > 0)
    GROUP BY chunk"""


def multi_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``OTHER_SOURCES`` and return row count, distinct key count and watermark per table."""
    lake = inputs.create_empty_lake(spark)
    sources = [
        SourceTable(read_dataset(spark, data_dir, name), key, name, initial_mark=-1)
        for name, key in OTHER_SOURCES.items()
    ]
    bronze.ingest_all(lake, sources)

    def summarize_ingest(source: SourceTable) -> DataFrame:
        return (
            lake[bronze_table_name(source.name)]
            .read()
            .agg(
                F.lit(source.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(source.key).alias("distinct_keys"),
                F.lit(bronze.stored_mark(lake, source))
                .cast("long")
                .alias("last_offset"),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_ingest, sources))


INGESTED_SOURCES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
        coalesce(max({key}), -1) AS last_offset
    FROM {name} WHERE {key} > -1""" for name, key in OTHER_SOURCES.items())


def append_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source rows to a legacy table, evolving its schema to add the new column."""
    table = inputs.create_empty_lake(spark)[BRONZE]
    table.append(read_dataset(spark, data_dir, "legacy_customers"))
    table.append(inputs.source_rows(spark, data_dir), allow_new_columns=True)
    return table.read()


LEGACY_AND_SOURCE_SQL = f"""
    SELECT id, name, email, country, NULL::TIMESTAMP AS updated_at FROM legacy_customers
    UNION ALL {SOURCE_SQL}"""


def layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers with the new source rows and return gold."""
    lake = inputs.create_ingested_lake(spark, data_dir)
    refresh(lake, inputs.get_customer_source(spark, data_dir))
    return lake[GOLD].read()


_REFRESHED_LAYERS_CTE = f"""
    WITH bronze AS ({BRONZE_SQL} UNION ALL {PENDING_ROWS_SQL}),
    silver AS (SELECT * FROM bronze {LATEST_PER_ID_SQL}),
    gold AS (SELECT country, count(*) AS customers FROM silver GROUP BY country)"""
REFRESHED_GOLD_SQL = f"{_REFRESHED_LAYERS_CTE} SELECT * FROM gold"


def layer_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all layers up to date, then process only the new source rows and return gold."""
    lake = inputs.create_ingested_lake(spark, data_dir)
    process_pending_runs(lake)
    refresh_incrementally(lake, inputs.get_customer_source(spark, data_dir))
    return lake[GOLD].read()


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lake and return the row counts of each layer's tables."""
    lake = inputs.create_ingested_lake(spark, data_dir)
    refresh(lake, inputs.get_customer_source(spark, data_dir))
    return get_row_counts(lake)


REFRESHED_ROW_COUNTS_SQL = f"""
    {_REFRESHED_LAYERS_CTE}
    SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
    UNION ALL SELECT 'ingest_logs',
        (SELECT count(*) FROM ingest_logs) + (count(*) + 999) // 1000 FROM ({PENDING_ROWS_SQL})
    UNION ALL SELECT 'bad_records', count(*) FROM bronze WHERE email IS NULL
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'gold', count(*) FROM gold"""


def multi_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``REFINED_SOURCES`` and total the bronze, bad and silver rows and amount per group."""
    lake = inputs.create_empty_lake(spark)
    specs = [
        Refinement(
            name,
            keys,
            order_by=[time_col, amount_col, group_col],
            rules=[not_null_rule(required_col)],
            groups=[group_col],
            count_name="silver_rows",
            sums={"total_amount": f"CAST({amount_col} AS DOUBLE)"},
        )
        for name, (
            keys,
            time_col,
            required_col,
            group_col,
            amount_col,
        ) in REFINED_SOURCES.items()
    ]

    def build_source(spec: Refinement) -> SourceTable:
        return SourceTable(
            read_dataset(spark, data_dir, spec.name), spec.keys[0], spec.name, -1
        )

    def summarize_layers(spec: Refinement) -> DataFrame:
        bronze_counts_df = count_by(
            lake[spec.bronze].read(), spec.groups, "bronze_rows"
        )
        bad_counts_df = count_by(lake[spec.bad_records].read(), spec.groups, "bad_rows")
        totals_df = merge_totals(
            bronze_counts_df.unionByName(bad_counts_df, True),
            lake[spec.gold].read(),
            spec.groups,
        )
        renamed_df = totals_df.withColumnRenamed(spec.groups[0], "group_value")
        return renamed_df.select(F.lit(spec.name).alias("table_name"), "*")

    refresh_all(lake, [(build_source(spec), spec) for spec in specs])
    return reduce(DataFrame.unionByName, map(summarize_layers, specs))


REFINED_SOURCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {group_col} AS group_value, count(*) AS bronze_rows,
        count(*) - count({required_col}) AS bad_rows, count(*) FILTER (wins) AS silver_rows,
        coalesce(sum({amount_col}) FILTER (wins), 0)::DOUBLE AS total_amount
    FROM (SELECT *, 1 = row_number() OVER (
              PARTITION BY {", ".join(keys)}
              ORDER BY {time_col} DESC NULLS LAST, {amount_col} DESC NULLS LAST, {group_col} DESC NULLS LAST
          ) AS wins FROM {name} WHERE {keys[0]} > -1)
    GROUP BY {group_col}"""
    for name, (
        keys,
        time_col,
        required_col,
        group_col,
        amount_col,
    ) in REFINED_SOURCES.items()
)
