"""Tests for lake table read consistency after successful, repeated and failed writes."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from smeltery.errors import SchemaDriftError, TableError
from smeltery.sources import files
from smeltery.sources.lake import Lake
from smeltery.sources.table import (
    NUM_HASH_PARTITIONS,
    KEYS_PER_RANGE,
    MAX_RANGES,
    Table,
)
from tests.support import InjectedFailure, assert_rows_equal, list_files, create_df

SCHEMA = "id long, name string"
DISTANT_KEY = 5 * KEYS_PER_RANGE


@pytest.fixture
def table(lake):
    return lake["bronze/things"]


@pytest.fixture
def ranged(lake):
    return lake.ranged("silver/things", "id")


@pytest.fixture(params=["by run", "by range", "whole"])
def any_table(request, lake, table, ranged):
    return {"by run": table, "by range": ranged, "whole": lake["gold/things"]}[
        request.param
    ]


def assert_stored(table, expected):
    """Assert that both the table API and a direct Parquet read return the expected rows."""
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        table.spark.read.parquet(table.uri).select("id", "name"), expected
    )


def inject_write_failure(df):
    return df.withColumn("name", F.expr("if(id > 0, raise_error('disk full'), name)"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_appends_match_columns_by_name(spark, tmp_path, file_format):
    table = Lake(spark, str(tmp_path), file_format, {"compression": "zstd"})[
        "bronze/things"
    ]
    table.append(create_df([(1, "a")], SCHEMA))
    table.append(create_df([(None, 1)], "name string, id long"))
    assert_rows_equal(table.read(), [(1, "a"), (1, None)])
    assert table.count() == 2
    assert all(
        path.endswith(f".zstd.{file_format}") for path in table.read().inputFiles()
    )


def test_preserves_nested_types_and_special_characters_in_column_names(spark, table):
    df = spark.sql(
        "SELECT map('k', array(1)) AS `a.b`, named_struct('x', 1.5) AS `c d`"
    )
    table.append(df)
    table.append(table.read())
    assert table.read().collect() == df.collect() * 2


@pytest.mark.parametrize(
    "row, schema, message",
    [
        ((1, "a", 2), f"{SCHEMA}, age int", "unexpected column age"),
        (("1", "a"), "id string, name string", "column id is string instead of bigint"),
        ((1,), "id long", "missing column name"),
    ],
)
def test_append_rejects_schema_drift_and_leaves_table_unchanged(
    table, row, schema, message
):
    table.append(create_df([(1, "a")], SCHEMA))
    with pytest.raises(SchemaDriftError, match=message):
        table.append(create_df([row], schema))
    assert_rows_equal(table.read(), [(1, "a")])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table):
    table.append(create_df([(1, "a")], SCHEMA))
    table.append(create_df([(2, "b", 9)], f"{SCHEMA}, age int"), allow_new_columns=True)
    assert_rows_equal(table.read(), [(1, "a", None), (2, "b", 9)])
    with pytest.raises(SchemaDriftError):
        table.append(
            create_df([(3, "c", "9")], f"{SCHEMA}, age string"), allow_new_columns=True
        )


def test_failed_write_is_not_visible_to_readers(any_table):
    any_table.replace(create_df([(1, "a")], SCHEMA))
    failing_df = inject_write_failure(
        create_df([(0, "x"), (2, "b")], SCHEMA).repartition(2)
    )
    for method_name, *args in (["replace"], ["append"], ["overwrite", {"0"}]):
        if hasattr(any_table, method_name):
            with pytest.raises(Exception, match="disk full"):
                getattr(any_table, method_name)(failing_df, *args)
            assert_stored(any_table, [(1, "a")])


def test_replace_supports_self_referencing_and_empty_input(any_table):
    any_table.replace(create_df([(0, "a")], SCHEMA))
    for step in (1, 2):
        any_table.replace(any_table.read().withColumn("id", F.col("id") + DISTANT_KEY))
        assert_stored(any_table, [(step * DISTANT_KEY, "a")])
    any_table.replace(any_table.read().where("id < 0"))
    assert_stored(any_table, [])


@pytest.mark.parametrize("renames", [1, 2])
def test_interrupted_swap_is_completed_on_next_access(table, renames):
    table.replace(create_df([(1, "old")], SCHEMA))
    mock_move = mock.Mock(
        wraps=files.move, side_effect=[mock.DEFAULT] * renames + [InjectedFailure()]
    )
    with mock.patch.object(files, "move", mock_move), pytest.raises(InjectedFailure):
        table.replace(create_df([(1, "new")], SCHEMA))
    assert_stored(table, [(1, "new")])
    table.replace(create_df([(1, "newer")], SCHEMA))
    assert_stored(table, [(1, "newer")])


def test_named_appends_are_idempotent_across_rewrites(table):
    batches = {"monday": [(10, "a"), (11, "b")], "Tuesday, 1/2": [(20, "c")]}
    for _ in range(2):
        for name, rows in batches.items():
            table.append(create_df(rows, SCHEMA), name)
        table.rewrite(table.read_stored().where("id <> 10"))
    table.append(create_df(batches["monday"], SCHEMA), "monday")
    assert_stored(table, [(11, "b"), (20, "c")])
    assert_rows_equal(table.read_run(2), [(20, "c")])


def test_rejected_concurrent_append_preserves_committed_data(lake, table):
    def write_after_concurrent_append(df, uri):
        lake["bronze/things"].append(create_df([(1, "winner")], SCHEMA))
        return Table._write(table, df, uri)

    with mock.patch.object(
        table, "_write", write_after_concurrent_append
    ), pytest.raises(TableError):
        table.append(create_df([(2, "loser")], SCHEMA))
    assert_stored(table, [(1, "winner")])


def test_bytes_per_append_stay_constant_as_table_grows(table):
    sizes = []
    for _ in range(4):
        table.append(create_df([(1, "a")], SCHEMA).coalesce(1))
        sizes.append(table.stored_bytes())
    assert sizes[3] - sizes[2] == pytest.approx(sizes[0], abs=16)


def test_inherited_files_are_read_in_place_and_never_modified(lake, tmp_path):
    external_path = str(tmp_path / "outside")
    create_df([(1, "a"), (2, "b")], SCHEMA).write.partitionBy("name").parquet(
        external_path
    )
    original_files = list_files(external_path)
    table = replace(lake, inherited={"bronze/things": external_path})["bronze/things"]
    table.append(create_df([(3, "c")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "c")])
    table.replace(table.read().where("id > 1"))
    table.clear_previous()
    assert_stored(table, [(2, "b"), (3, "c")])
    assert list_files(external_path) == original_files


def test_reading_missing_table_raises_unless_schema_is_provided(table):
    with pytest.raises(TableError):
        table.read()
    assert table.count() == 0
    assert_rows_equal(table.read_or_empty(create_df([], SCHEMA).schema), [])


def test_exists_raises_for_directory_with_unmanaged_files(table):
    create_df([(1, "a")], SCHEMA).write.parquet(table.uri)
    with pytest.raises(TableError, match="import"):
        table.exists()


def test_overwrite_replaces_only_specified_partitions(ranged):
    df = create_df(
        [(None, "a"), (1, "b"), (DISTANT_KEY, "c"), (-DISTANT_KEY, "d")], SCHEMA
    )
    ranged.replace(df)
    untouched_files = ranged.read_parts({"-5"}, df.schema).inputFiles()
    assert (
        ranged.overwrite(
            create_df([(None, "A"), (2 * DISTANT_KEY, "e")], SCHEMA), {"0", "5", "10"}
        )
        == 2
    )
    assert_stored(ranged, [(None, "A"), (-DISTANT_KEY, "d"), (2 * DISTANT_KEY, "e")])
    assert (
        len(untouched_files) == 1 and untouched_files[0] in ranged.read().inputFiles()
    )


@pytest.mark.parametrize(
    "key, most_parts",
    [
        ("xxhash64(id)", 2 * MAX_RANGES),
        ("hex(id)", NUM_HASH_PARTITIONS),
        ("date_from_unix_date(int(id))", NUM_HASH_PARTITIONS),
    ],
)
def test_partition_count_is_bounded_for_non_sequential_keys(
    spark, ranged, key, most_parts
):
    df = spark.range(4 * MAX_RANGES).selectExpr(f"{key} AS id")
    assert most_parts / 2 < len(ranged.parts_of(df)) <= most_parts


def test_lake_is_readable_after_moving_root_directory(spark, lake):
    lake["gold/things"].replace(create_df([(1, "a")], SCHEMA))
    new_root = Path(lake.root).rename(lake.root + "-moved")
    assert_rows_equal(
        Lake(spark, new_root.as_uri()).sql("SELECT name FROM gold_things"), [("a",)]
    )


def test_scheme_only_root_uses_one_bucket_per_layer(spark):
    assert Lake(spark, "s3a://")["bronze/customers"].uri == "s3a://bronze/customers"


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    uri = str(tmp_path / "note")
    files.create_text_atomically(spark, uri, "first ü")
    with pytest.raises(OSError):
        files.create_text_atomically(spark, uri, "second")
    assert files.read_text(spark, uri) == "first ü"
