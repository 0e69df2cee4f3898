"""Tests that hot keys are salted or deduplicated while all other rows are unchanged."""

from smeltery.llm.copies import MAX_ROWS_PER_ID, deduplicate_hot_keys, salt_hot_keys
from tests.support import assert_rows_equal, create_df

SCHEMA = "id long, hashed long"
SKEWED_ROWS = [(1, 10)] * 3 * MAX_ROWS_PER_ID + [(1, 11)] * 2
UNSKEWED_ROWS = [(2, 20)] * MAX_ROWS_PER_ID + [(3, 10)]


def test_salting_gives_hot_keys_unique_hashes_regardless_of_partitioning():
    df = create_df(SKEWED_ROWS + UNSKEWED_ROWS, SCHEMA)
    salted_rows = salt_hot_keys(df.repartition(5), "id", "hashed").collect()
    assert len({row.hashed for row in salted_rows if row.id == 1}) == len(SKEWED_ROWS)
    assert_rows_equal([row for row in salted_rows if row.id != 1], UNSKEWED_ROWS)
    assert_rows_equal(salt_hot_keys(df.coalesce(1), "id", "hashed"), salted_rows)


def test_deduplicates_only_hot_keys():
    deduplicated_df = deduplicate_hot_keys(
        create_df(SKEWED_ROWS + UNSKEWED_ROWS, SCHEMA), "id", ["hashed"]
    )
    assert_rows_equal(deduplicated_df, [*set(SKEWED_ROWS), *UNSKEWED_ROWS])
    unskewed_df = create_df(UNSKEWED_ROWS, SCHEMA)
    assert deduplicate_hot_keys(unskewed_df, "id", ["hashed"]) is unskewed_df
