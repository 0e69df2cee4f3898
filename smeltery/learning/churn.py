"""Customer churn prediction."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.customers import billed_cents, distinct_events
from smeltery.functions.time import micros_between, timestamp_literal
from smeltery.learning.classifier import fit_classifier, is_held_out
from smeltery.sources.scratch import materialize

_MICROS_PER_DAY = 86_400 * 10**6
# Time constants, in days, of the exponentially decayed activity features.
_LOOKBACK_DAYS = (7, 30, 90)


def predict_churn(
    events: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=30)
) -> DataFrame:
    """Predict the churn probability of each customer with an event before ``cutoff``.

    A customer is labelled ``churned`` if they have no event within ``horizon`` after the cutoff.
    Features cover recency, tenure, frequency, spend and the error and refund rate before the
    cutoff. The model is fitted on the customers whose ``row_set`` is 'train'.
    """
    cutoff_ts = timestamp_literal(cutoff)
    occurred_at = F.col("occurred_at")
    is_before_cutoff = occurred_at < cutoff_ts
    days_before_cutoff = micros_between(occurred_at, cutoff_ts) / _MICROS_PER_DAY
    daily_activity = (
        distinct_events(
            events, "customer_id", "occurred_at", "event_type", "amount_cents"
        )
        .where(
            F.col("customer_id").isNotNull()
            & (occurred_at < cutoff_ts + F.lit(horizon))
        )
        .groupBy(
            "customer_id",
            F.when(is_before_cutoff, occurred_at.cast("date")).alias("day"),
        )
        .agg(
            F.min(F.when(is_before_cutoff, days_before_cutoff)).alias("age"),
            F.count_if(is_before_cutoff).alias("events"),
            F.count_if(
                is_before_cutoff & F.col("event_type").isin("error", "refund")
            ).alias("troubles"),
            F.sum(F.when(is_before_cutoff, billed_cents())).alias("cents"),
        )
    )
    age = F.col("age")
    features = {
        "idle_days": F.min(age),
        "log_idle_days": F.log1p(F.min(age)),
        "log_tenure": F.log1p(F.max(age)),
        "missed_visits": F.log1p(
            F.min(age) * F.count(age) / (F.max(age) - F.min(age) + 7)
        ),
        "log_active_days": F.log1p(F.count(age)),
        "log_events": F.log1p(F.sum("events")),
        "log_cents": F.log1p(F.greatest(F.sum("cents"), F.lit(0))),
        "trouble_share": F.sum("troubles") / (F.sum("events") + 1),
        **{f"activity_{n}d": F.log1p(F.sum(F.exp(-age / n))) for n in _LOOKBACK_DAYS},
    }
    customers = materialize(
        daily_activity.groupBy("customer_id")
        .agg(
            F.bool_and(age.isNotNull()).alias("churned"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .where(F.col("idle_days").isNotNull())
        .withColumn(
            "row_set", F.when(is_held_out("customer_id"), "test").otherwise("train")
        )
    )
    score = fit_classifier(
        customers.where("row_set = 'train'"), list(features), "churned"
    )
    return customers.select("customer_id", "row_set", "churned", score.alias("score"))
