"""Detect daily anomalies in load volume, cadence and content.

Each metric gets a variance-stabilizing transform with a known sampling error, ``noise``. The
baseline is the rolling median and median absolute deviation (MAD) of the neighbouring days,
which are robust to a few outliers and track gradual growth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.customers import ATTRIBUTE_COLUMNS
from smeltery.functions.time import micros_between, parse_timestamp

# Number of hash buckets for countries, so that rare and invalid codes do not dominate the metric.
_MIX_GROUPS = 16
# Converts a MAD to a standard deviation, assuming normally distributed data.
_MAD_TO_SIGMA = 1.4826
_MIN_BASELINE_DAYS = 5


def detect_load_anomalies(
    audit_log: DataFrame,
    bronze: DataFrame,
    neighbour_days: int = 14,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the observed ``value`` and ``expected`` value per ``load_date`` and ``metric``.

    ``score`` is a robust z-score, or null if the baseline has too few days. A row is flagged
    ``anomalous`` if its absolute score exceeds ``threshold``.
    """
    metric_window = Window.partitionBy("metric").orderBy(F.unix_date("load_date"))
    baseline_samples = F.collect_list(F.struct("value", "level")).over(
        metric_window.rangeBetween(-neighbour_days, neighbour_days)
    )
    deviations = F.transform(
        "nearby.level", lambda level: F.abs(level - F.col("normal"))
    )
    sigma = F.greatest(_MAD_TO_SIGMA * _median(deviations), "noise")
    has_baseline = F.size("nearby") >= _MIN_BASELINE_DAYS
    z_score = F.when(has_baseline, (F.col("level") - F.col("normal")) / sigma)
    return (
        _compute_audit_metrics(audit_log)
        .unionByName(_compute_content_metrics(bronze))
        .where(F.col("value").isNotNull())
        .withColumn("nearby", baseline_samples)
        .withColumn("normal", _median(F.col("nearby.level")))
        .select(
            "load_date",
            "metric",
            "value",
            _median(F.col("nearby.value")).alias("expected"),
            F.round(z_score, 3).alias("score"),
        )
        .withColumn("anomalous", (F.abs("score") > threshold).eqNullSafe(True))
    )


def _compute_audit_metrics(audit_log: DataFrame) -> DataFrame:
    daily_loads = (
        audit_log.distinct()
        .select(parse_timestamp(F.col("ts"), separators="T").alias("time"), "row_count")
        .dropna()
        .groupBy(F.col("time").cast("date").alias("load_date"))
        .agg(
            F.sum("row_count").alias("rows"),
            F.count("*").alias("chunks"),
            F.min("time").alias("started"),
        )
    )
    # The unpartitioned window is safe: there is one row per day, regardless of the log's size.
    previous_start = F.lag("started").over(Window.orderBy("load_date"))
    daily_loads = daily_loads.withColumn(
        "hours", micros_between(previous_start, F.col("started")) / 3.6e9
    )
    metrics = F.array(
        _build_magnitude_metric("rows_ingested", F.col("rows")),
        _build_magnitude_metric("chunks", F.col("chunks")),
        _build_magnitude_metric("hours_since_last_run", F.col("hours")),
    )
    return daily_loads.select("load_date", F.inline(metrics))


def _compute_content_metrics(bronze: DataFrame) -> DataFrame:
    row_count = F.col("rows")
    bucket_counts = (
        bronze.where(F.col("updated_at").isNotNull())
        .groupBy(
            F.col("updated_at").cast("date").alias("load_date"),
            F.pmod(F.xxhash64("country"), F.lit(_MIX_GROUPS)).alias("group"),
        )
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(F.isnull(c)).alias(c) for c in ATTRIBUTE_COLUMNS),
        )
    )
    expected_share = (
        F.sum(row_count).over(Window.partitionBy("group"))
        / bucket_counts.agg(F.sum(row_count)).scalar()
    )
    chi_square = F.sum(F.pow(row_count, 2) / F.col("usual_share")) / F.sum(
        row_count
    ) - F.sum(row_count)
    degrees_of_freedom = _MIX_GROUPS - 1
    reduced_chi_square = F.round(chi_square / degrees_of_freedom, 6)
    metrics = F.array(
        _build_magnitude_metric("bronze_rows", F.sum(row_count)),
        *(
            _rate(f"null_{name}_rate", F.sum(name), F.sum(row_count))
            for name in ATTRIBUTE_COLUMNS
        ),
        _build_metric(
            "country_mix_shift",
            reduced_chi_square,
            F.cbrt(reduced_chi_square),
            F.lit((2 / (9 * degrees_of_freedom)) ** 0.5),
        ),
    )
    counts_by_day = bucket_counts.withColumn("usual_share", expected_share).groupBy(
        "load_date"
    )
    return counts_by_day.agg(metrics.alias("metrics")).select(
        "load_date", F.inline("metrics")
    )


def _build_magnitude_metric(name: str, value: Column) -> Column:
    """Build a log-scaled metric for a count or duration, with a noise floor of about 10%."""
    clamped = F.greatest(value, F.lit(0))
    return _build_metric(
        name, value, F.log1p(clamped), F.greatest(1 / F.sqrt(clamped + 1), F.lit(0.1))
    )


def _rate(name: str, match_count: Column, row_count: Column) -> Column:
    """Build a rate metric, arcsine-transformed so its sampling error depends only on row count."""
    noise = F.greatest(1 / F.sqrt(row_count), F.lit(0.01))
    return _build_metric(
        name,
        match_count / row_count,
        2 * F.asin(F.sqrt(match_count / row_count)),
        noise,
    )


def _build_metric(name: str, value: Column, level: Column, noise: Column) -> Column:
    fields = {"value": value, "level": level, "noise": noise}
    return F.struct(
        F.lit(name).alias("metric"),
        *(expr.cast("double").alias(field) for field, expr in fields.items()),
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        sorted_values[F.shiftright(count - 1, 1)]
        + sorted_values[F.shiftright(count, 1)]
    ) / 2
