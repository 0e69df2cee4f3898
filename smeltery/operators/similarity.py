"""Exact similarity self-join for strings at edit distance 1 or 2, without an all-pairs comparison.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so the
others appear unchanged in the longer string at known offsets. Each string therefore gets one bucket
(blocking key) per way of omitting two segments, and is only compared within its buckets.

Strings with a lot in common, such as addresses in the same domain, can produce oversized buckets.
These are split instead of compared: their entries differ only in the omitted segments, so the same
step is repeated on those shorter remainders until buckets are small or cannot be split further.
"""

import json
from functools import reduce
from itertools import chain, combinations, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension
from smeltery.session import choose_task_count
from smeltery.sources.scratch import materialize, materialize_and_count

MAX_EDITS = 2
# Buckets that reach roughly this size are split instead of compared pairwise.
MAX_BUCKET_SIZE = 128
# A bucket counts as oversized when at least this many of its entries appear in the sample.
_HOT_BUCKET_SAMPLES = 8
# Fewer segments mean fewer buckets per string; more segments shorten remainders in fewer rounds.
_INITIAL_SEGMENTS = (3, 3, 4)
_RESPLIT_SEGMENTS = 6
_MEMBERS_PER_TASK = 1_000_000


def find_similar_pairs(
    texts_df: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs of distinct strings within Levenshtein distance 2, measured in code points.

    ``texts_df`` has the columns ``text`` and ``id``, both unique. The result has ``text_a`` and
    ``text_b`` (with ``text_a < text_b``), their ``id_a`` and ``id_b``, and the number of ``edits``.
    """
    texts_df, text_count = materialize_and_count(texts_df)
    num_tasks = choose_task_count(texts_df.sparkSession, text_count)
    if len(texts_df.inputFiles()) < num_tasks:
        texts_df = materialize(texts_df.repartition(num_tasks, "id"))
    # Emit one entry per string and possible length difference (``extra``) from its shorter match.
    entries_df = texts_df.select(
        "id",
        F.col("text").alias("rest"),
        F.lit(0).cast("long").alias("bucket"),
        F.explode(
            F.sequence(F.lit(0), F.least(F.lit(MAX_EDITS), F.length("text")))
        ).alias("extra"),
    ).withColumn("anchored", F.col("extra") == 0)
    entry_count = text_count * (MAX_EDITS + 1)

    final_bucket_dfs, estimated_rows = [], 0
    for num_segments in chain(_INITIAL_SEGMENTS, repeat(_RESPLIT_SEGMENTS)):
        bucketed_df = _place(entries_df, num_segments)
        estimated_rows += entry_count * len(
            _enumerate_edit_layouts(num_segments, extra=1)
        )
        oversized_df, oversized_count = materialize_and_count(
            _find_oversized_buckets(entries_df, num_segments, max_bucket_size)
        )
        if not oversized_count:
            final_bucket_dfs.append(bucketed_df)
            break
        flagged_df = join_dimension(
            bucketed_df, oversized_df.withColumn("crowded", F.lit(True)), ["bucket"]
        )
        final_bucket_dfs.append(flagged_df.where("crowded IS NULL").drop("crowded"))
        to_split_df, entry_count = materialize_and_count(
            flagged_df.where("crowded").drop("crowded")
        )
        # After the first round most strings are in an oversized bucket; pruning isn't worth it yet.
        entries_df = (
            _prune_and_trim_buckets(to_split_df)
            if len(final_bucket_dfs) > 1
            else to_split_df
        )

    # Each string expands to dozens of rows, more than the session's partitions are sized for.
    num_partitions = max(num_tasks, estimated_rows // _MEMBERS_PER_TASK)
    buckets_df = reduce(DataFrame.unionByName, final_bucket_dfs).repartition(
        num_partitions, "bucket"
    )
    return _verify_candidate_pairs(_find_candidate_pairs(buckets_df), texts_df)


def _place(entries_df: DataFrame, num_segments: int) -> DataFrame:
    """Assign each entry to one sub-bucket per pair of omitted segments, which become its ``rest``.

    Segment boundaries follow the shorter string of a pair. Of the ``extra`` code points,
    ``shift`` belong to the first omitted segment and the others to the second. An entry stays
    ``anchored`` as long as it can be the shorter string.
    """
    remainder = F.col("rest")
    extra = F.col("extra")
    shift = F.col("shift")
    layouts_json = json.dumps(
        [_enumerate_edit_layouts(num_segments, n) for n in range(MAX_EDITS + 1)]
    )
    layouts = F.from_json(
        F.lit(layouts_json), "array<array<struct<one: int, two: int, shift: int>>>"
    )

    def get_boundary(index_sql: str) -> Column:
        return F.expr(f"int(size * ({index_sql}) div {num_segments})")

    def slice_remainder(start: Column, end: Column) -> Column:
        return F.substring(remainder, start + 1, end - start)

    first_start = get_boundary("one")
    first_end = get_boundary("one + 1") + shift
    second_start = get_boundary("two") + shift
    second_end = get_boundary("two + 1") + extra
    unchanged_parts = (
        F.left(remainder, first_start),
        slice_remainder(first_end, second_start),
        F.substr(remainder, second_end + 1),
    )
    return (
        entries_df.withColumn("size", F.length(remainder) - extra)
        .select("*", F.inline(layouts[extra]))
        .where((first_start <= first_end) & (second_start <= second_end))
        .select(
            "id",
            F.concat(
                slice_remainder(first_start, first_end),
                slice_remainder(second_start, second_end),
            ).alias("rest"),
            F.xxhash64("bucket", "size", "one", "two", *unchanged_parts).alias(
                "bucket"
            ),
            "extra",
            (F.col("anchored") & (shift == 0)).alias("anchored"),
        )
    )


def _enumerate_edit_layouts(num_segments: int, extra: int) -> list[dict[str, int]]:
    """List the ways to distribute two edits that add ``extra`` code points over two segments.

    Adjacent segments are treated as one, which also covers two edits within a single segment.
    Non-adjacent segments get one edit each, so each changes length by at most one.
    """
    return [
        {"one": first, "two": second, "shift": shift}
        for first, second in combinations(range(num_segments), 2)
        for shift in ([0] if second == first + 1 else range(extra - 1, 2))
    ]


def _find_oversized_buckets(
    entries_df: DataFrame, num_segments: int, max_bucket_size: int
) -> DataFrame:
    """Estimate which sub-buckets to split again. Sampling error affects speed, not correctness."""
    min_samples = min(_HOT_BUCKET_SAMPLES, max_bucket_size)
    return (
        _place(entries_df.sample(min_samples / max_bucket_size, seed=0), num_segments)
        .where(F.length("rest") - F.col("extra") > MAX_EDITS)
        .groupBy("bucket")
        .count()
        .where(F.col("count") >= min_samples)
        .select("bucket")
    )


def _prune_and_trim_buckets(entries_df: DataFrame) -> DataFrame:
    """Drop buckets with no anchor and strip each bucket's common prefix and suffix from ``rest``.

    Neither step changes the resulting pairs. An untrimmed long prefix or suffix would produce
    several oversized buckets in every round and multiply the number of entries.
    """
    remainder = F.col("rest")
    prefix_length = F.col("head")
    suffix_length = F.col("tail")

    def get_common_prefix_length(text: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
        )
        return (
            F.array_position(F.array_append(char_matches, False), False).cast("int") - 1
        )

    min_length = F.min(F.length(remainder) - F.col("extra"))
    prefix_length_expr = F.least(get_common_prefix_length(remainder), min_length)
    suffix_length_expr = F.least(
        get_common_prefix_length(F.reverse(remainder)), min_length - prefix_length_expr
    )
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        F.bool_or("anchored").alias("usable"),
        prefix_length_expr.alias("head"),
        suffix_length_expr.alias("tail"),
    )
    return (
        join_dimension(
            entries_df,
            materialize(bucket_stats_df.where("usable")),
            ["bucket"],
            "inner",
        )
        .withColumn(
            "rest",
            F.substring(
                remainder,
                prefix_length + 1,
                F.length(remainder) - prefix_length - suffix_length,
            ),
        )
        .select(*entries_df.columns)
    )


def _find_candidate_pairs(bucketed_df: DataFrame) -> DataFrame:
    """Return the id pairs that share a bucket and whose remainders are within ``MAX_EDITS``."""
    anchors_df = bucketed_df.where("anchored").select(
        "bucket", F.col("id").alias("anchor_id"), F.col("rest").alias("anchor_rest")
    )
    dedup_condition = F.when(F.col("anchored"), F.col("anchor_id") < F.col("id"))
    return (
        bucketed_df.join(anchors_df.hint("shuffle_hash"), "bucket")
        .where(dedup_condition.otherwise(F.col("anchor_id") != F.col("id")))
        .where(F.levenshtein("anchor_rest", "rest", MAX_EDITS) >= 0)
        .select(
            F.least("id", "anchor_id").alias("x"),
            F.greatest("id", "anchor_id").alias("y"),
        )
        .distinct()
    )


def _verify_candidate_pairs(pairs_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    for side in ("x", "y"):
        pairs_df = pairs_df.join(
            texts_df.select("id", F.struct("text", "id")).toDF(side, f"_{side}"), side
        )
    lesser = F.least("_x", "_y")
    greater = F.greatest("_x", "_y")
    return pairs_df.select(
        lesser["text"].alias("text_a"),
        greater["text"].alias("text_b"),
        lesser["id"].alias("id_a"),
        greater["id"].alias("id_b"),
        F.levenshtein("_x.text", "_y.text", MAX_EDITS).alias("edits"),
    ).where("edits > 0")
