"""Whether the ingest has done its job: its audit log against bronze, and silver against source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.customers import DETAILS, KEYS
from smeltery.functions.time import parse_time
from smeltery.operators.changes import differences
from smeltery.operators.ranges import count_in_ranges, coverage_faults
from smeltery.sources.scratch import materialize


def daily_volume(audit_log: DataFrame) -> DataFrame:
    """Chunks and rows ingested per day, their totals so far, and the idle days before it.

    Repeated entries count once, and entries whose ``ts`` is not a valid time are left out.
    """
    days = (
        audit_log.distinct()
        .groupBy(parse_time(F.col("ts"), separators="T").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("chunks"),
            F.sum("row_count").alias("rows_ingested"),
            F.max("end_offset").alias("mark"),
        )
        .where(F.col("run_date").isNotNull())
    )
    # One row per calendar day is left, however long the log.
    by_date = Window.orderBy("run_date")
    return days.select(
        "run_date",
        "chunks",
        "rows_ingested",
        F.sum("rows_ingested").over(by_date).alias("rows_to_date"),
        F.max("mark").over(by_date).alias("mark_to_date"),
        (F.datediff("run_date", F.lag("run_date").over(by_date)) - 1).alias(
            "idle_days"
        ),
    )


def log_coverage(audit_log: DataFrame, source: DataFrame, mark: int) -> DataFrame:
    """The runs of ids up to ``mark`` that no entry claims or several do, with their source rows."""
    faults = materialize(coverage_faults(audit_log.distinct(), 0, mark))
    return count_in_ranges(faults, source, "id").select(
        (F.col("start_offset") + 1).alias("first_id"),
        F.col("end_offset").alias("last_id"),
        "finding",
        F.col("range_rows").alias("source_rows"),
    )


def log_against_bronze(audit_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each logged chunk with the rows and ids that bronze holds in its range.

    The ``status`` is 'short' or 'extra' if there are fewer or more ids than rows were logged.
    """
    chunks = audit_log.select("start_offset", "end_offset", "row_count")
    held = F.col("bronze_ids")
    logged = F.col("row_count")
    status = F.when(held < logged, "short").when(held > logged, "extra").otherwise("ok")
    return (
        count_in_ranges(chunks, bronze, "id")
        .withColumnsRenamed({"range_rows": "bronze_rows", "range_keys": "bronze_ids"})
        .withColumn("status", status)
    )


def silver_against_source(silver: DataFrame, source: DataFrame, mark: int) -> DataFrame:
    """The customers on which silver and the source disagree, each with a ``finding``.

    'pending' ones await the next ingest, while 'missed' ones lie behind its mark. 'deleted' ones
    have left the source, and 'stale' ones differ in the ``changed_columns``.
    """
    stored, live = F.col("before"), F.col("after")
    finding = (
        F.when(live.isNull(), "deleted")
        .when(stored.isNotNull(), "stale")
        .when(F.col("id") > mark, "pending")
        .otherwise("missed")
    )
    changed = [
        F.when(~stored[n].eqNullSafe(live[n]), n) for n in (*DETAILS, "updated_at")
    ]
    return differences(silver.dropna(subset=list(KEYS)), source, KEYS).select(
        *KEYS,
        finding.alias("finding"),
        F.when(finding == "stale", F.concat_ws(",", *changed)).alias("changed_columns"),
    )
