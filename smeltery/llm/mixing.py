"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its token share raised to an exponent between 0 (uniform weights) and 1 (the
natural mix). Each source fills its token quota from its documents, which are hashed into blocks
that are reshuffled every epoch. The number of blocks roughly equals the number of documents per
block, so window partitions stay within about the square root of the corpus size, however skewed the
sources are. Sources remain in a DataFrame throughout, so there can be any number of them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.copies import salt_hot_keys
from smeltery.llm.frames import PassthroughColumns, hash_bucket, explode_range
from smeltery.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each job runs four bisection steps on the exponent by evaluating every midpoint it might need.
_HALVINGS_PER_JOB = 4
_BISECTION_JOBS = 5
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a mix.

    ``entropy`` is the entropy of the weights, scaled from the natural mix (0) to uniform (1).
    ``max_epochs`` limits how often a source may be repeated and takes precedence over ``entropy``.
    ``budget`` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    entropy: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError("entropy must be in [0, 1] and budget in (0, max_epochs]")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row for each time a document is sampled.

    Adds ``n_tokens`` (the word count, unless ``tokens`` is given), ``exponent``, ``source_weight``,
    a zero-based ``epoch``, and a ``position`` between 0 and 1. When sorted by position, every
    contiguous range has the target weights. Each source ends within half a document of its quota.
    The result depends on the seed but not on the partitioning.

    A null source is treated as a separate source. Documents without tokens, including null texts,
    are never sampled. Duplicate rows, however many, and rows with null IDs are sampled normally.
    """
    word_count = F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    passthrough = PassthroughColumns(
        docs,
        id=F.xxhash64("doc_id"),
        # Serialize as JSON to make the join key null-safe.
        source=F.to_json(F.struct("source")),
        n_tokens=F.greatest(
            (word_count if tokens is None else tokens).cast("long"), F.lit(0)
        ),
        shuffle=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    block_keys = ["source", "block"]
    df = salt_hot_keys(passthrough.rows, "id", "shuffle")
    df = df.withColumn("block", hash_bucket(math.isqrt(docs.count()) + 1, "shuffle"))
    totals_df = df.groupBy(*block_keys).agg(F.sum("n_tokens").alias("block_tokens"))
    blocks_df = materialize(totals_df.where(F.col("block_tokens") > 0))
    sources_df = materialize(
        blocks_df.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
    )
    schedule_df = _plan_block_epochs(
        blocks_df, add_temperature_weights(sources_df, target), seed
    )

    offset_in_block = _token_offset(
        "n_tokens", Window.partitionBy(*block_keys).orderBy("shuffle")
    )
    midpoint = F.col("offset") + F.col("in_block") + F.col("n_tokens") / 2
    sampled_df = (
        df.join(schedule_df, block_keys)
        .withColumn("in_block", offset_in_block)
        .select("*", F.inline("visits"))
        .withColumn(
            "position", F.when(F.col("n_tokens") > 0, midpoint / F.col("quota"))
        )
        .where(F.col("position") < 1)
    )
    return passthrough.restore(
        sampled_df, "n_tokens", "exponent", "source_weight", "epoch", "position"
    )


def resample_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Sample with ``mix_sources`` and return only the original columns of ``docs``, unchanged."""
    passthrough = PassthroughColumns(
        docs, doc_id="doc_id", text="text", source="source"
    )
    return passthrough.restore(mix_sources(passthrough.rows, target, seed=seed))


def add_temperature_weights(
    sources_df: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``source_weight`` and ``quota`` to sources with positive ``tokens``.

    Uses the smallest exponent, to within 1e-6, at which neither the entropy nor any source's epoch
    count exceeds the target. With a single source, the exponent is 1.
    """
    size = F.col("tokens")
    stats_df = sources_df.agg(
        F.count("*"), F.sum(size), F.min(size), F.sum(size * F.log(size))
    )
    n_sources, total_tokens, min_tokens, weighted_log_sizes = stats_df.fillna(1).first()
    natural_entropy = math.log(total_tokens) - weighted_log_sizes / total_tokens
    target_entropy = natural_entropy + target.entropy * (
        math.log(n_sources or 1) - natural_entropy
    )
    log_share = F.log(size / total_tokens)
    low, exponent, normalizer = 0.0, 1.0, 1.0
    for _ in range(_BISECTION_JOBS if n_sources > 1 else 0):
        step = (exponent - low) / 2**_HALVINGS_PER_JOB
        midpoints = [low + step * i for i in range(1, 2**_HALVINGS_PER_JOB)]
        raw_weight = F.exp(F.col("trial") * log_share)
        candidates_df = (
            sources_df.select("tokens", F.explode(F.lit(midpoints)).alias("trial"))
            .groupBy("trial")
            .agg(F.sum(raw_weight), F.sum(raw_weight * log_share))
        )
        # Entropy and the maximum epoch count both decrease as the exponent increases.
        for candidate, weight_sum, weighted_logs in sorted(candidates_df.collect()):
            entropy = math.log(weight_sum) - candidate * weighted_logs / weight_sum
            epochs = (
                target.budget
                * (min_tokens / total_tokens) ** (candidate - 1)
                / weight_sum
            )
            if (
                entropy <= target_entropy + _ROUNDING_TOLERANCE
                and epochs <= target.max_epochs + _ROUNDING_TOLERANCE
            ):
                exponent, normalizer = candidate, weight_sum
                break
            low = candidate
    weight = F.round(F.exp(exponent * log_share) / normalizer, 14)
    quota = F.round(weight * target.budget * total_tokens)
    return sources_df.withColumns(
        {
            "exponent": F.lit(exponent),
            "source_weight": weight,
            "quota": F.least(quota, F.floor(size * target.max_epochs)).cast("long"),
        }
    )


def _plan_block_epochs(
    blocks_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Collect each block's epochs and token offsets within its source's quota as ``visits``."""
    epochs_df = sources_df.where(F.col("quota") > 0).withColumn(
        "epoch", explode_range(F.ceil(F.col("quota") / F.col("tokens")))
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"
    )
    offset = F.col("epoch") * F.col("tokens") + _token_offset(
        "block_tokens", epoch_window
    )
    return (
        blocks_df.join(epochs_df, "source")
        .withColumn("offset", offset)
        .where(F.col("offset") < F.col("quota"))
        .groupBy("source", "block")
        .agg(
            F.collect_list(F.struct("epoch", "offset")).alias("visits"),
            *(
                F.first(name).alias(name)
                for name in ("exponent", "source_weight", "quota")
            ),
        )
    )


def _token_offset(tokens_col: str, window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(tokens_col).over(running_window) - F.col(tokens_col)
