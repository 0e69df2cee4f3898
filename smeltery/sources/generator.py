"""Synthetic sign-up data for populating a source table in load tests."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ["".join(letters) for letters in product("bdfgklmnprstvz", "aeiou")]
_COUNTRIES = (
    "AR AU BR CA CH DE EG ES FI FR GB ID IN IT JP KE MX NG NL NZ PL SE US ZA".split()
)
_MAIL_DOMAINS = ["inbox.example", "letters.example", "mail.example", "post.example"]
_ROWS_PER_TASK = 5_000_000


def generate_signups(spark: SparkSession, row_count: int, seed: int) -> DataFrame:
    """Generate ``row_count`` rows with ``row_no`` (1-based), ``name``, ``email`` and ``country``.

    Values are derived from a hash of the seed and row number, so the output is deterministic
    regardless of partitioning or retries. Duplicate emails occur occasionally, as in real data.
    """

    def random_choice(choices: list[str], salt: str) -> Column:
        hash_value = F.xxhash64(F.lit(seed).cast("long"), "row_no", F.lit(salt))
        return F.split(F.lit(" ".join(choices)), " ")[
            F.pmod(hash_value, len(choices)).cast("int")
        ]

    def random_word(num_syllables: int, salt: str) -> Column:
        return F.concat(
            *(random_choice(_SYLLABLES, f"{salt} {i}") for i in range(num_syllables))
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    return (
        spark.range(1, row_count + 1, numPartitions=num_partitions)
        .toDF("row_no")
        .withColumns(
            {"given": random_word(2, "given"), "family": random_word(3, "family")}
        )
        .select(
            "row_no",
            F.initcap(F.concat_ws(" ", "given", "family")).alias("name"),
            F.concat_ws(
                "@",
                F.concat_ws(".", "given", "family"),
                random_choice(_MAIL_DOMAINS, "domain"),
            ).alias("email"),
            random_choice(_COUNTRIES, "country").alias("country"),
        )
    )
