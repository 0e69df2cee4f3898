"""Compare key range and insert operations with iterative reference implementations."""

from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from smeltery.operators.ranges import (
    compute_chunk_ranges,
    count_in_ranges,
    find_gaps_and_overlaps,
    get_next_chunk,
)
from tests.support import assert_rows_equal, create_df

RANGE_SCHEMA = "start_offset long, end_offset long"
offsets = st.integers(-3, 60)
range_lists = st.lists(
    st.builds(lambda start, width: (start, start + width), offsets, st.integers(-2, 5)),
    min_size=10,
    max_size=60,
)


def test_chunk_ranges_match_keyset_pagination(spark):
    df = spark.range(-5, 400).selectExpr("id * id * id AS key")
    expected, offset = [], 0
    while chunk := get_next_chunk(df, "key", offset, 64).collect():
        expected.append((offset, chunk[-1].key, len(chunk)))
        offset = chunk[-1].key
    assert_rows_equal(compute_chunk_ranges(df, "key", 0, 64), expected)


def test_duplicate_keys_stay_in_same_chunk():
    df = create_df([(key,) for key in [1, *[2] * 500, 3, 4, 5, None]], "key int")
    assert_rows_equal(
        compute_chunk_ranges(df, "key", 0, 2), [(0, 2, 501), (2, 3, 1), (3, 5, 2)]
    )


@given(range_lists, st.lists(st.none() | offsets, min_size=40, max_size=150))
def test_counts_in_overlapping_ranges(ranges, keys):
    def get_keys_in_range(start, end):
        return [key for key in keys if key is not None and start < key <= end]

    counts_df = count_in_ranges(
        create_df(ranges, RANGE_SCHEMA), create_df(zip(keys), "key long"), "key"
    )
    assert_rows_equal(
        counts_df,
        [
            (*r, len(get_keys_in_range(*r)), len(set(get_keys_in_range(*r))))
            for r in set(ranges)
        ],
    )


@given(range_lists, st.sampled_from([-1, 0, 1, 40, 70]))
def test_gaps_and_overlaps_match_brute_force_scan(ranges, watermark):
    def classify_offset(offset):
        range_count = sum(start < offset <= end for start, end in ranges)
        return {0: "gap", 1: None}.get(range_count, "overlap")

    runs = [
        (list(run), issue)
        for issue, run in groupby(range(1, watermark + 1), classify_offset)
        if issue
    ]
    expected = [(run[0] - 1, run[-1], issue) for run, issue in runs]
    assert_rows_equal(
        find_gaps_and_overlaps(create_df(ranges, RANGE_SCHEMA), 0, watermark), expected
    )
