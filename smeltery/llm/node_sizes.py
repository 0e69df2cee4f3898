"""Find the tree nodes that contain sets from more than one component.

Each set belongs to dozens of nodes and is the only member of nearly all of them, so shuffling one
row per membership would cost far more than the rest of the join. Instead, tasks pre-aggregate
member counts in arrays, and Spark shuffles the partial counts bucketed by node. Even a heavily
skewed node produces only one entry per batch of a task's members.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm import arrays
from smeltery.llm.memory import frees_memory
from smeltery.llm.text import Texts
from smeltery.session import choose_task_count

Batches = Iterable[pa.RecordBatch]
Counts = dict[str, np.ndarray]

# Approximate maximum number of members a task holds in memory, both before and after the shuffle.
MEMBERS_AT_ONCE = 2**19

_FIELD_DTYPES = {
    "node": np.uint64,
    "size": np.int64,
    "heaviest": np.int64,
    "is_mixed": np.bool_,
}


def find_multi_component_nodes(
    sets_df: DataFrame, expand_sets: Callable[[Batches], Batches], num_members: int
) -> DataFrame:
    """Return each multi-component ``node`` with its ``size`` and minimum component ID (``heaviest``).

    ``expand_sets`` maps ``sets_df`` to approximately ``num_members`` membership rows with ``node``
    and ``component`` columns.
    """
    num_tasks = choose_task_count(sets_df.sparkSession, num_members)
    buckets = num_tasks * (num_members // (num_tasks * MEMBERS_AT_ONCE) + 1)
    packed_schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in _FIELD_DTYPES)]
    )
    return (
        sets_df.mapInArrow(partial(_count, expand_sets, buckets), packed_schema)
        .repartitionById(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_merge_node_counts, "node long, size long, heaviest long")
    )


@frees_memory
def _count(
    expand_sets: Callable[[Batches], Batches], buckets: int, set_batches: Batches
) -> Batches:
    for member_batch in _coalesce_batches(expand_sets(set_batches)):
        counts = _aggregate_by_node(
            node=member_batch["node"].to_numpy().view(np.uint64),
            size=np.ones(member_batch.num_rows, np.int64),
            heaviest=member_batch["component"].to_numpy(),
            is_mixed=np.zeros(member_batch.num_rows, bool),
        )
        bucket_ids = ((counts["node"] >> 32) * buckets >> 32).astype(np.int32)
        offsets = arrays.find_run_offsets(bucket_ids)
        packed = {
            name: arrays.to_binary_array(values, offsets)
            for name, values in counts.items()
        }
        yield pa.record_batch({"bucket": bucket_ids[offsets[:-1]], **packed})


@frees_memory
def _merge_node_counts(batches: Batches) -> Batches:
    for batch, _ in arrays.rebatch_by_group(batches, "bucket"):
        unpacked = {
            name: Texts.of(batch[name]).data.view(dtype)
            for name, dtype in _FIELD_DTYPES.items()
        }
        counts = _aggregate_by_node(**unpacked)
        is_mixed = counts.pop("is_mixed")
        yield pa.record_batch(
            {name: counts[name][is_mixed].view(np.int64) for name in counts}
        )


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= MEMBERS_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _aggregate_by_node(
    node: np.ndarray, size: np.ndarray, heaviest: np.ndarray, is_mixed: np.ndarray
) -> Counts:
    """Aggregate the counts into one entry per node, sorted by ascending node ID."""
    sort_indices = np.argsort(node)
    node = node[sort_indices]
    heaviest = heaviest[sort_indices]
    is_mixed = is_mixed[sort_indices]
    is_mixed[1:] |= (node[1:] == node[:-1]) & (heaviest[1:] != heaviest[:-1])
    group_starts = arrays.find_run_offsets(node)[:-1]
    return {
        "node": node[group_starts],
        "size": np.add.reduceat(size[sort_indices], group_starts),
        "heaviest": np.minimum.reduceat(heaviest, group_starts),
        "is_mixed": np.logical_or.reduceat(is_mixed, group_starts),
    }
