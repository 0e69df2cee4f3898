"""Exact top-k inner product search using exhaustive term-at-a-time scoring.

Queries and candidates are both partitioned into blocks, and each block pair forms one group of
bounded size, so neither side is broadcast. Each group builds an inverted index of its candidates
(one posting list per dimension), accumulates scores and emits its local top k for a final merge.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.frames import hash_bucket, explode_range
from smeltery.session import choose_task_count

# Number of vector components per query or candidate block.
BLOCK_COMPONENTS = 2**20

# Number of score accumulators per batch, sized to fit in the CPU cache.
_MAX_ACCUMULATORS = 2**16
_GROUPS_PER_TASK = 4
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to the
    integer ``floor(scale * x)``, so scores are exact. Ties go to the smaller id, and a query never
    matches its own id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short vectors
    are treated as zero-padded. Duplicate candidate rows can occupy several ranks; query rows are
    deduplicated. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_tasks = choose_task_count(queries.sparkSession)
    query_blocks, candidate_blocks = _choose_block_counts(
        _count_components(queries),
        _count_components(candidates),
        k,
        block_components,
        num_tasks,
    )
    # At most k duplicates of a row can rank in the top k, so drop the rest to limit block skew.
    counts = candidates.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).alias("n")
    )
    candidates = counts.withColumn("copy", explode_range(F.col("n"))).select(
        "vec_id", "vector"
    )

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        block_cols = {"query_block": query_block, "candidate_block": candidate_block}
        return (
            df.withColumns(block_cols)
            .repartition(num_tasks, *block_cols)
            .groupBy(*block_cols)
        )

    grouped_queries = group_by_block_pair(
        queries.distinct()
        .toDF("query_id", "query")
        .withColumn("query_hash", F.xxhash64("query")),
        hash_bucket(query_blocks, "query_id", "query"),
        explode_range(candidate_blocks),
    )
    grouped_candidates = group_by_block_pair(
        candidates,
        explode_range(query_blocks),
        hash_bucket(candidate_blocks, "vec_id", "vector"),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, scale)

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        grouped_queries.cogroup(grouped_candidates)
        .applyInArrow(search, _HITS_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # NaN compares as greater than infinity.
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return typed.toDF("vec_id", "vector").where(F.col("vec_id").isNotNull() & is_finite)


def _count_components(df: DataFrame) -> int:
    return df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0


def _choose_block_counts(
    query_size: int, candidate_size: int, k: int, block_components: int, num_tasks: int
) -> tuple[int, int]:
    """Choose query and candidate block counts that bound block size and keep all tasks busy.

    Each extra query block replicates the candidates, while each extra candidate block replicates
    the queries and adds ``k`` hits per query. The counts are chosen to balance these costs.
    """
    num_groups = _GROUPS_PER_TASK * num_tasks
    balanced = min(
        math.isqrt(num_groups * k * query_size // max(candidate_size, 1)), num_groups
    )
    query_blocks = max(query_size // block_components + 1, balanced)
    return query_blocks, max(
        candidate_size // block_components + 1, num_groups // query_blocks
    )


class _SparseRows:
    """Quantized vectors in sparse COO format: non-zero weights with their row and term indices."""

    def __init__(self, vectors: pa.ChunkedArray, scale: float):
        values, offsets = arrays.flatten_lists(vectors.combine_chunks())
        with np.errstate(over="ignore"):
            weights = np.nan_to_num(np.floor(scale * values))
        nonzero_indices = np.flatnonzero(weights)
        self.rows = arrays.get_parent_indices(offsets)[nonzero_indices]
        self.terms = nonzero_indices - offsets[self.rows]
        self.weights = weights[nonzero_indices]
        self.dimensions = int(np.diff(offsets).max(initial=0))
        self.largest = int(np.abs(weights).max(initial=0))


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: float
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_coo = _SparseRows(queries["query"], scale)
    candidate_coo = _SparseRows(candidates["vector"], scale)
    fits_int64 = (query_coo.largest + 1) * (candidate_coo.largest + 1) * (
        query_coo.dimensions + 1
    ) <= _INT64_INFO.max
    to_ints = (
        partial(np.asarray, dtype=np.int64) if fits_int64 else np.frompyfunc(int, 1, 1)
    )

    term_order = np.argsort(candidate_coo.terms, kind="stable")
    offsets = candidate_coo.terms[term_order].searchsorted(
        np.arange(1, query_coo.dimensions + 1)
    )
    posting_rows = np.split(candidate_coo.rows[term_order], offsets)
    postings = list(
        zip(posting_rows, np.split(to_ints(candidate_coo.weights[term_order]), offsets))
    )
    query_weights = to_ints(query_coo.weights)

    hits = [np.empty((3, 0), np.int64)]
    batch_size = max(_MAX_ACCUMULATORS // max(len(vec_ids), 1), 16)
    for start in range(0, len(query_ids) if len(vec_ids) else 0, batch_size):
        is_self_match = query_ids[start : start + batch_size, None] == vec_ids
        batch_slice = slice(*query_coo.rows.searchsorted([start, start + batch_size]))
        terms, term = np.unique(query_coo.terms[batch_slice], return_inverse=True)
        weights = np.zeros((len(terms), len(is_self_match)), query_weights.dtype)
        weights[term, query_coo.rows[batch_slice] - start] = query_weights[batch_slice]

        scores = np.zeros(is_self_match.T.shape, query_weights.dtype)
        for term, weight_per_query in zip(terms, weights):
            rows, posting_weights = postings[term]
            scores[rows] += np.multiply.outer(posting_weights, weight_per_query)
        scores = scores.T.clip(_INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64, order="C"
        )
        query_idx, vec_idx = _top_k_indices(scores, is_self_match, k)
        hits.append(
            np.stack([start + query_idx, vec_ids[vec_idx], scores[query_idx, vec_idx]])
        )

    query_idx, vec_id, score = np.concatenate(hits, axis=1)
    result = queries.select(["query_id", "query_hash"]).take(query_idx)
    return result.append_column("vec_id", [vec_id]).append_column("score", [score])


def _top_k_indices(
    scores: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores without sorting; lower indices win ties."""
    scores = np.where(is_self_match, _INT64_INFO.min, scores)
    cutoff_idx = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
    is_above = scores > cutoff
    is_tied = (scores == cutoff) & ~is_self_match
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
