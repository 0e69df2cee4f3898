"""Identity resolution queries that link accounts belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import inputs
from smeltery.reports import identity
from smeltery.sources.files import read_dataset


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster of accounts connected by shared emails."""
    return identity.cluster_by_shared_email(inputs.bronze_rows(spark, data_dir))


EMAIL_CLUSTERS_SQL = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT id, translate(trim(email, ' ' || chr(9) || chr(13) || chr(10)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
        FROM bronze_customers WHERE id IS NOT NULL),
    personal AS (
        SELECT * FROM holdings WHERE address <> ''
        QUALIFY count(*) OVER (PARTITION BY address) <= 10),
    links AS (SELECT x.id AS a, y.id AS b FROM personal x JOIN personal y USING (address)),
    reached AS (
        SELECT id, id AS other FROM holdings
        UNION SELECT id, b FROM reached JOIN links ON a = other)
    SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
    FROM reached GROUP BY id"""


def merge_confirmed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each confirmed duplicate to its survivor id and flag groups with conflicting reviews."""
    return identity.cluster_confirmed_duplicates(
        read_dataset(spark, data_dir, "match_reviews")
    )


CONFIRMED_DUPLICATES_SQL = """
    WITH RECURSIVE links AS (
        SELECT unnest([id_a, id_b]) AS a, unnest([id_b, id_a]) AS b
        FROM match_reviews WHERE same_person AND id_a <> id_b),
    reached AS (
        SELECT a AS id, a AS other FROM links
        UNION SELECT id, b FROM reached JOIN links ON a = other),
    members AS (
        SELECT id, min(other) AS survivor_id, count(DISTINCT other) AS group_size
        FROM reached GROUP BY id)
    SELECT *, survivor_id IN (
        SELECT x.survivor_id FROM match_reviews
        JOIN members x ON x.id = id_a JOIN members y ON y.id = id_b
        WHERE NOT same_person AND id_a <> id_b AND x.survivor_id = y.survivor_id) AS disputed
    FROM members"""


def similar_email_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source emails with an edit distance of one or two."""
    return identity.find_similar_emails(inputs.source_rows(spark, data_dir))
