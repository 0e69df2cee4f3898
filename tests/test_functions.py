"""Tests for column expressions, using the Python standard library as the reference.

All malformed lines are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import functions as F

from smeltery.customers import CUSTOMER_SCHEMA, normalized
from smeltery.functions import records
from smeltery.functions.time import (
    format_iso_timestamp,
    micros_between,
    period_start,
    timestamp_literal,
)
from tests.support import assert_rows_equal, create_df

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
TIMES = [
    datetime(1000, 1, 1, 5, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(9999, 12, 30, 18, 0, 0, 1),
]


def mutate_samples(samples, alphabet, count):
    """Yield ``count`` random samples, each with up to two insertions, deletions or substitutions."""
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *alphabet])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        yield text


def test_time_arithmetic_is_exact_in_any_year_and_timezone():
    time_col = F.col("time")
    period = timedelta(hours=6)
    actual_df = create_df(zip(TIMES), "time timestamp_ntz").select(
        format_iso_timestamp(time_col),
        micros_between(timestamp_literal(EPOCH), time_col),
        period_start(time_col, period),
    )
    expected = [
        (
            t.isoformat(timespec="microseconds"),
            (t - EPOCH) // MICROSECOND,
            t - (t - EPOCH) % period,
        )
        for t in TIMES
    ]
    assert_rows_equal(actual_df, expected)


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2025, 7, 1, tzinfo=UTC).astimezone(
        timezone(timedelta(hours=9))
    )
    assert_rows_equal(
        spark.range(1).select(timestamp_literal(aware_datetime)),
        [(datetime(2025, 7, 1),)],
    )


def test_normalization_changes_case_of_ascii_only_and_is_idempotent():
    rows = [
        (1, "\u00a0Ann \t\nLee ", " İÉA@X.example", " straße", None),
        (2, " ", "", None, None),
    ]
    normalized_df = normalized(create_df(rows, CUSTOMER_SCHEMA))
    assert_rows_equal(
        normalized_df,
        [(1, "Ann Lee", "İÉa@x.example", "STRAßE", None), (2, *[None] * 4)],
    )
    assert_rows_equal(normalized(normalized_df), normalized_df)


def test_csv_fields_round_trip():
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('ab ",\\#\0é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(rows)
    lines_df = create_df(zip(buffer.getvalue().splitlines()), "line string")
    actual = lines_df.select(
        F.transform(records.split_csv_fields(F.col("line")), records.csv_text)
    ).collect()
    assert [row[0] for row in actual] == [
        [field or None for field in row] for row in rows * 2
    ]


def test_json_parsing_matches_standard_parser():
    samples = [
        '{"id":1,"s":"a\\"\\\\b","n":null,"id":-2.5e3}',
        '{"a":{"x":[1,{"y":"z"}],"x":true},"b":[],"":false}',
        ' { "end" : 0 , "s" : "[{" } ',
        '{"a":1},{"end":0}',
        "{}",
    ]
    lines = sorted(
        set(mutate_samples(samples, [*"{}[]\",:\\ 01.e-'\tx/", "NaN", "null"], 6000))
    )
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }

    def get_expected_types(line):
        try:
            value = json.loads(line, parse_constant=int)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        return {
            name: json_types.get(type(field), "number") for name, field in value.items()
        }

    parsed = F.col("members")
    names = records.get_json_keys(parsed)
    types = F.transform(
        names, lambda name: records.json_type(records.get_json_field(parsed, name))
    )
    actual_df = (
        create_df(zip(lines), "line string")
        .withColumn("members", records.parse_json_object(F.col("line")))
        .select("line", F.map_from_arrays(names, types))
    )
    assert [
        (line, actual)
        for line, actual in actual_df.collect()
        if actual != get_expected_types(line)
    ] == []
