"""Duplicate account detection with a classifier trained on reviewed pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import collapse_whitespace, trim_to_null
from smeltery.learning.classifier import fit_classifier, is_held_out
from smeltery.operators.joins import join_skewed
from smeltery.sources.scratch import materialize

# Strings beyond this Levenshtein distance are all treated as equally dissimilar.
_MAX_EDIT_DISTANCE = 24


def score_duplicate_pairs(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each pair with the probability that both accounts belong to the same person.

    ``pair_set`` is 'train' for the training pairs, and 'test' or 'unreviewed' for the others.
    All features are symmetric in the two accounts, and either account may be missing.
    """
    pair_members = reviews.select(
        "pair_id", "same_person", F.posexplode(F.array("id_a", "id_b"))
    )
    pairs = (
        join_skewed(pair_members.withColumnRenamed("col", "id"), accounts, ["id"])
        .withColumn("profile", _build_account_profile())
        .groupBy("pair_id", "same_person")
        .agg(
            F.min_by("profile", "pos").alias("a"), F.max_by("profile", "pos").alias("b")
        )
    )
    features = _build_pair_features(F.col("a"), F.col("b"))
    pair_set = (
        F.when(F.col("same_person").isNull(), "unreviewed")
        .when(is_held_out("pair_id"), "test")
        .otherwise("train")
        .alias("pair_set")
    )
    numeric_features = [
        F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name)
        for name, expr in features.items()
    ]
    pairs = materialize(
        pairs.select("pair_id", "same_person", pair_set, *numeric_features)
    )
    score = fit_classifier(
        pairs.where("pair_set = 'train'"), list(features), "same_person"
    )
    return pairs.select("pair_id", "pair_set", score.alias("score"))


def _build_account_profile() -> Column:
    email = F.lower(trim_to_null(F.col("email")))
    mailbox = F.substring_index(F.substring_index(email, "@", 1), "+", 1)
    words = F.split(F.lower(trim_to_null(collapse_whitespace(F.col("name")))), " ")
    return F.struct(
        F.sort_array(words).alias("words"),
        F.translate(mailbox, "._-", "").alias("mailbox"),
        F.substring_index(email, "@", -1).alias("domain"),
        F.upper(trim_to_null(F.col("country"))).alias("country"),
        F.col("id").cast("double").alias("serial"),
    )


def _build_pair_features(a: Column, b: Column) -> dict[str, Column]:
    def compute_edit_distance(left: Column, right: Column) -> Column:
        return F.pmod(
            F.levenshtein(left, right, _MAX_EDIT_DISTANCE),
            F.lit(_MAX_EDIT_DISTANCE + 2),
        )

    def extract_initials(words: Column) -> Column:
        return F.transform(words, lambda word: F.left(word, F.lit(1)))

    name_distance = compute_edit_distance(
        F.array_join(a.words, " "), F.array_join(b.words, " ")
    )
    mailbox_distance = compute_edit_distance(a.mailbox, b.mailbox)
    shared_word_count = F.size(F.array_intersect(a.words, b.words))
    return {
        "have_names": a.words.isNotNull() & b.words.isNotNull(),
        "have_emails": a.mailbox.isNotNull() & b.mailbox.isNotNull(),
        "name_distance": F.log1p(name_distance),
        "same_name": name_distance == 0,
        "close_name": name_distance <= 2,
        "same_initials": extract_initials(a.words) == extract_initials(b.words),
        "shared_words": F.greatest(shared_word_count, F.lit(0)),
        "mailbox_distance": F.log1p(mailbox_distance),
        "close_mailbox": mailbox_distance <= 3,
        "same_domain": a.domain == b.domain,
        "same_country": a.country == b.country,
        "other_country": a.country != b.country,
        "signed_up_together": 1 / F.log(F.abs(a.serial - b.serial) + 2),
    }
