"""Tests for shard balance, locality and numbering."""

from collections import defaultdict
from datetime import date
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.sharding import assign_shards, write_shards
from smeltery.sources.files import read_dataset
from tests.llm.corpus import documents, has_extras
from tests.support import assert_rows_equal

POINT_SCHEMA = "doc_id long, size long, x double, source string"


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [shards[shard] for shard in range(max(shards, default=-1) + 1)]


def test_grid_is_split_along_widest_dimension_into_equal_squares():
    rows = [(8 * x + y, 1, x, date(2025, 1, 1 + y)) for x in range(8) for y in range(8)]
    grid_df = documents(rows, "doc_id long, size long, x long, y date")
    shards = group_by_shard(
        assign_shards(grid_df, F.col("size"), ["x", "y"], target_bytes=16).collect()
    )
    quadrants = [
        {(row.x // 4, (row.y.day - 1) // 4) for row in shard_rows}
        for shard_rows in shards
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_splits_hot_keys_and_large_groups_but_colocates_small_groups(tmp_path):
    edge_cases = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.0]
    rows = [
        (n, 1 + n % 10, edge_cases[n % 6], ["hot", "hot", None, f"s{n}"][n % 4])
        for n in range(3000)
    ]
    rows += [(None, None, None, None), *rows[-2:]]
    group_key = F.greatest(F.floor(F.col("doc_id") / 3), F.lit(400))
    points_df = documents(rows, POINT_SCHEMA)
    sharded_df = assign_shards(
        points_df, F.col("size"), ["source", "x"], shards=5, group=group_key
    )
    shards = group_by_shard(sharded_df.collect())
    sizes = [sum(row.size or 0 for row in shard_rows) for shard_rows in shards]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 60
    assigned_rows = [row for shard_rows in shards for row in shard_rows]
    assert len(assigned_rows) == len(rows) and all(map(has_extras, assigned_rows))
    assert (
        len(
            {(r.doc_id // 3, r.shard) for r in assigned_rows if (r.doc_id or 0) >= 1203}
        )
        == 599
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    for shard, shard_rows in enumerate(shards):
        (path,) = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        assert pq.ParquetFile(path).read()["slot"].to_pylist() == list(
            range(len(shard_rows))
        )


def test_heavily_duplicated_row_does_not_skew_shards():
    rows = [(n, 1, float(n), "a") for n in range(400)] + [(7, 1, 7.0, "a")] * 400
    sharded_df = assign_shards(
        documents(rows, POINT_SCHEMA), F.col("size"), ["x"], shards=4
    )
    assert list(map(len, group_by_shard(sharded_df.collect()))) == [200] * 4


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(count):
    points_df = documents([(n, 10**n, 1.0, "a") for n in range(count)], POINT_SCHEMA)
    shards = group_by_shard(
        assign_shards(points_df, F.col("size"), ["x"], shards=4).collect()
    )
    assert sum(map(len, shards)) == count and len(shards) <= 4
    with pytest.raises(ValueError):
        assign_shards(points_df, F.col("size"), ["x"])


def test_query_assigns_all_documents_to_eight_balanced_shards(spark, sample_tables):
    rows = queries.balanced_shards(spark, sample_tables).collect()
    docs = read_dataset(spark, sample_tables, "documents").collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 1, crc32(d.text.encode()), "bytes")
        for d in docs
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    sizes = [sum(row.size for row in shard_rows) for shard_rows in group_by_shard(rows)]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max(
        row.size for row in rows
    )
