"""Impute a customer's country with naive Bayes over name and email features.

The model is a table of counts that stays in Spark, so there is no limit on feature cardinality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_email
from smeltery.learning.classifier import is_held_out
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize

# Smoothing strength: a feature needs about this many examples to outweigh the country priors.
_PRIOR_WEIGHT = 5.0


def predict_countries(accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Predict one of ``countries``, with a ``confidence``, for each account not used in training.

    ``row_set`` is 'missing' if the account's country is null or not in ``countries``, and 'test'
    if it is known but was held out.
    """
    valid_countries = countries.select("country", F.lit(True).alias("listed"))
    row_set = (
        F.when(F.col("listed").isNull(), "missing")
        .when(is_held_out("id"), "test")
        .otherwise("train")
    )
    account_features = materialize(
        join_dimension(accounts, valid_countries, ["country"]).select(
            "id",
            "country",
            row_set.alias("row_set"),
            _extract_features().alias("clues"),
        )
    )
    inference_df = account_features.where("row_set != 'train'")
    weights = _fit_feature_weights(account_features.where("row_set = 'train'"))
    predictions = materialize(
        _select_top_countries(inference_df.select("clues").distinct(), weights)
    )
    scored_df = join_dimension(inference_df, predictions, ["clues"])
    return scored_df.select("id", "row_set", "predicted_country", "confidence")


def _extract_features() -> Column:
    """Build the feature array: an empty bias feature, the email domain and the name's alphabet."""
    domain = F.substring_index(normalize_email(F.col("email")), "@", -1)
    non_ascii_letters = F.regexp_extract_all(
        F.lower("name"), F.lit(r"([\p{L}\p{M}&&[^a-z]])")
    )
    # Accented Latin letters distinguish languages; for other scripts, the code block is enough.
    code_points = F.transform(
        non_ascii_letters,
        lambda c: F.when(F.ascii(c) < 0x250, F.ascii(c)).otherwise(
            F.ascii(c).bitwiseAND(~0x7F)
        ),
    )
    alphabet = F.sort_array(F.array_distinct(code_points)).cast("array<string>")
    return F.array(
        F.lit(""),
        F.concat_ws(" ", F.lit("domain"), domain),
        F.concat_ws(" ", F.lit("alphabet"), alphabet),
    )


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Compute each feature's log ``weights`` for the countries it was observed with.

    With smoothing towards the country priors, a feature has zero weight for all other countries,
    so the table is sparse. The empty bias feature holds the log priors.
    """
    counts = materialize(
        train_df.select(F.explode("clues").alias("clue"), "country")
        .groupBy("clue", "country")
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("clue"))
    priors = counts.where("clue = ''").select("country", share.alias("share"))
    feature_weight = F.log1p(F.col("count") / (_PRIOR_WEIGHT * F.col("share")))
    weight = F.when(F.col("clue") == "", F.log("share")).otherwise(feature_weight)
    weights = F.collect_list(F.struct("country", weight.alias("weight"))).alias(
        "weights"
    )
    return materialize(
        join_dimension(counts, priors, ["country"]).groupBy("clue").agg(weights)
    )


def _select_top_countries(feature_sets: DataFrame, weights: DataFrame) -> DataFrame:
    # Decimal sums are order-independent, so tie-breaking is deterministic across reruns.
    odds = F.exp(F.sum(F.col("weight").cast("decimal(8, 5)")))
    return (
        join_dimension(
            feature_sets.withColumn("clue", F.explode("clues")),
            weights,
            ["clue"],
            "inner",
        )
        .select("clues", F.inline("weights"))
        .groupBy("clues", "country")
        .agg(odds.alias("odds"))
        .groupBy("clues")
        .agg(
            F.max(F.struct("odds", "country"))["country"].alias("predicted_country"),
            F.round(F.max("odds") / F.sum("odds"), 6).alias("confidence"),
        )
    )
