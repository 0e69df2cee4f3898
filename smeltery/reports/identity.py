"""Identity resolution reports for probable and confirmed duplicate accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_email
from smeltery.operators.aggregates import top_n_per_group
from smeltery.operators.components import connected_components
from smeltery.operators.joins import join_skewed
from smeltery.operators.similarity import find_similar_pairs
from smeltery.sources.scratch import materialize


def cluster_by_shared_email(
    bronze: DataFrame, max_ids_per_email: int = 10
) -> DataFrame:
    """Assign each id to a cluster of accounts linked by a shared current or historical email.

    An email used by more than ``max_ids_per_email`` ids is treated as a placeholder, such as a
    front desk address, and creates no links. Each cluster is identified by its smallest id.
    """
    accounts = bronze.where(F.col("id").isNotNull())
    email_ids = accounts.select(
        normalize_email(F.col("email")).alias("address"), "id"
    ).dropna()
    # One id over the limit is enough to detect a placeholder, so avoid shuffling the rest.
    capped_ids = top_n_per_group(
        email_ids.distinct(), ["address"], [F.asc("id")], max_ids_per_email + 1
    )
    email_window = Window.partitionBy("address")
    edges = capped_ids.select(
        F.min("id").over(email_window).alias("a"),
        F.col("id").alias("b"),
        F.count("*").over(email_window).alias("holders"),
    ).where(F.col("holders") <= max_ids_per_email)
    clusters = connected_components(edges).withColumnRenamed("node", "id")
    return (
        accounts.select("id")
        .distinct()
        .join(clusters, "id", "left")
        .select(
            "id",
            F.coalesce("component", "id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def cluster_confirmed_duplicates(reviews: DataFrame) -> DataFrame:
    """Map each account with a confirmed duplicate to the smallest id in its cluster.

    A rejected match never removes a link, but flags the cluster as ``disputed`` if both of its
    accounts belong to that cluster.
    """
    pairs = reviews.where("id_a != id_b").withColumnsRenamed({"id_a": "a", "id_b": "b"})
    clusters = materialize(connected_components(pairs.where("same_person")))
    rejected_pair_nodes = pairs.where("NOT same_person").select(
        "pair_id", F.explode(F.array("a", "b")).alias("node")
    )
    disputed_clusters = (
        join_skewed(rejected_pair_nodes, clusters, ["node"], "inner")
        .groupBy("pair_id", "component")
        .count()
        .where("count = 2")
        .select("component", F.lit(True).alias("disputed"))
        .distinct()
    )
    return join_skewed(clusters, disputed_clusters, ["component"]).select(
        F.col("node").alias("id"),
        F.col("component").alias("survivor_id"),
        F.col("size").alias("group_size"),
        F.col("disputed").isNotNull().alias("disputed"),
    )


def find_similar_emails(source: DataFrame) -> DataFrame:
    """Find all email pairs with an edit distance of 1 or 2, with the smallest id for each email."""
    emails = (
        source.select(normalize_email(F.col("email")).alias("text"), "id")
        .dropna()
        .groupBy("text")
        .agg(F.min("id").alias("id"))
    )
    return find_similar_pairs(emails).withColumnsRenamed(
        {"text_a": "email_a", "text_b": "email_b"}
    )
