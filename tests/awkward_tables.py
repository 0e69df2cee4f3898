"""Small edge-case tables with many nulls, ties, duplicates, hot keys and extreme values.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from smeltery.customers import CHANGE_SCHEMA, CUSTOMER_SCHEMA, EVENT_SCHEMA
from tests.support import create_arrow_table, at

SCHEMAS = {
    "source_customers": CUSTOMER_SCHEMA,
    "bronze_customers": CUSTOMER_SCHEMA,
    "customer_feed": CHANGE_SCHEMA,
    "usage_events": EVENT_SCHEMA,
    "legacy_customers": "id long, name string, email string, country string",
    "signup_requests": "request_no long, name string, email string, country string",
    "ingest_control": "last_offset long",
    "ingest_logs": "ts string, start_offset long, end_offset long, row_count long",
    "landing_lines": "file_name string, line_no long, raw_line string",
    "match_reviews": "pair_id long, id_a long, id_b long, same_person boolean",
    "countries": "country string, country_name string, region_name string",
    "customer": "c_custkey long, c_nationkey int",
    "orders": """o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz""",
    "lineitem": """l_orderkey long, l_linenumber int, l_partkey long, l_returnflag string,
        l_extendedprice double, l_shipdate timestamp_ntz""",
    "events": "event_id long, props string",
    "embeddings": "vec_id long, embedding array<float>",
}

IDS = [-(2**63), -1, 0, *range(1, 60), 2**31, 2**53 + 1, 2**63 - 1000]
NAMES = [
    None,
    "",
    " \t",
    "Ann Lee",
    " ann\u00a0 lee\r\n",
    "Zoë",
    "Zoe\u0308",
    'O"Neil, \\',
]
NAMES += ["\U0001f600" * 100, "\uffe6", "x" * 101, "x" * 99 + "  ", "Иван Иванов"]
EMAILS = [None, None, "", " ", "É@X.example", "İ@x.example", "no-at", "y" * 101]
EMAILS += [" Ann@X.example\n", "ann@x.example", "\u00a0ann@x.example"]
COUNTRIES = [None, "", "DE", "de", " DE", "NA", "FR", "ZZ", "straße", "Far Away Land"]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    at(1),
    at(32, microseconds=-1),
    at(32),
    at(32, minutes=30),
    at(32, minutes=60, microseconds=1),
    at(33, hours=6),
    at(39),
    at(40),
    # DST transitions in New York: the first time does not exist and the second is ambiguous.
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    at(151),
    at(152),
    at(182),
    datetime(2999, 1, 1, 0, 0, 0, 1),
]
DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 1, 2, 26, 200)]
DELAYS += [timedelta(hours=1, microseconds=1), timedelta(hours=26, microseconds=-1)]
LOG_TIMES = [
    "2025-01-01T00:00:00",
    "2025-01-01T23:59:59.999999",
    "2025-01-05T10:00:00.5",
]
LOG_TIMES += [
    "2025-03-09T02:30:00",
    "2025-02-30T00:00:00",
    "2025-01-02 00:00:00",
    "",
    "soon",
]
LOG_TIMES += [
    "2025-01-03T24:00:00",
    "2025-01-03T00:00:00\n",
    "2025-01-03T00:00:00.1234567",
]
CSV_LINES = [
    "id,name,email,country,updated_at",
    "\ufeffid,name,email,country,updated_at",
    "1,Ann,a@x.example,DE,2025-03-09 02:30:00",
    '"-007","Lee, ""Ann""","","\\",2025-01-01T00:00:00.1',
    "2, padded ,,,",
    "3,a,b,c,\r\n4,a,b,c,\r   \n\t",
    '5,a"b,c,d,',
    '6,"a"b,c,d,',
    '7,"open,c,d,',
    "8,a,b,c",
    "9,a,b,c,,",
    ",a,b,c,",
    "+1,a,b,c,",
    "9223372036854775808,a,b,c,",
    "-9223372036854775808,a,b,c,",
    "10,a,b,c,2025-02-29 00:00:00",
    "11,a,b,c,2025-01-01 00:00:60",
    "12,a,b,c,2025-01-01",
    "",
    '13,"' + 'long ""' * 3000 + '",b,c,',
]
JSON_LINES = [
    '{"id":1,"name":"A\\u00e9\\n\\"","email":"","updated_at":"2025-01-01T00:00:00"}',
    ' {"id":"-2","country":null,"tags":[1],"address":{"a":1,"a":2},"vip":true} ',
    '{"id":"x","id":3,"name":1,"name":null}',
    '{"id":4,"name":5}',
    '{"id":5.0}',
    '{"id":1e2}',
    '{"id":true}',
    '{"ID":6}',
    '{"id":99999999999999999999}',
    '{"id":7,"updated_at":"2025-13-01 00:00:00"}',
    '{"id":8,"updated_at":20250101}',
    "{}",
    '{"id":9} trailing',
    '{"id":9},{"id":10}',
    "{'id':9}",
    '[{"id":9}]',
    '{"id":9,"name":"cut',
    "null",
    "   ",
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for each table, skewed so that a third of customer rows are for customer 1."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(*extra_ids):
        return 1 if rng.random() < 1 / 3 else choice([*IDS, *extra_ids])

    def random_attributes():
        valid_email = f"user{rng.randrange(400)}@x.example"
        return choice(NAMES), choice([choice(EMAILS), valid_email]), choice(COUNTRIES)

    def random_timestamps():
        event_time = choice(TIMES)
        return event_time, (event_time or at(40)) + choice(DELAYS)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    offsets = [-(2**63), -5, *range(0, 50), 2**40, 2**63 - 1]
    offset_ranges = [
        (start, start + choice([-1, 0, 1, 2, 3]))
        for start in rng.choices(range(45), k=25)
    ]
    offset_ranges += [(choice(offsets), choice(offsets[:8])) for _ in range(3)] + [
        (43, 2**63 - 1)
    ]
    landing_files = {
        "a.csv": CSV_LINES,
        "b.csv": CSV_LINES[:4],
        "c.txt": ["x"],
        "a.jsonl": JSON_LINES,
    }
    landing_files["B.jsonl"] = JSON_LINES[:3] * 2
    return {
        "source_customers": [
            (n, *random_attributes(), choice(TIMES)) for n in rng.sample(IDS, 55)
        ],
        "bronze_customers": add_duplicates(
            [
                (random_id(None, None, None), *random_attributes(), choice(TIMES[:-1]))
                for _ in range(240)
            ]
        ),
        "customer_feed": add_duplicates(
            [
                (
                    n,
                    choice("IUUDd"),
                    random_id(70, 71),
                    *random_attributes(),
                    *random_timestamps(),
                )
                for n in range(150)
            ]
        ),
        "usage_events": add_duplicates(
            [
                (
                    n,
                    random_id(None, 99),
                    choice([None, "error"]),
                    choice([None, -5, 2**31 - 1]),
                    *random_timestamps(),
                )
                for n in range(300)
            ]
        ),
        "legacy_customers": [(n, *random_attributes()) for n in rng.sample(IDS, 10)],
        "signup_requests": [
            (n, *random_attributes()) for n in rng.sample(range(-50, 900), 150)
        ],
        "ingest_control": [(10,), (47,), (-3,), (47,)],
        "ingest_logs": add_duplicates(
            [
                (choice(LOG_TIMES), *bounds, choice([0, 1, 2]))
                for bounds in offset_ranges
            ]
        ),
        "landing_lines": [
            (name, line_no, line)
            for name, lines in landing_files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "match_reviews": [
            (n, random_id(99), choice(IDS), choice([True, False, None]))
            for n in range(99)
        ],
        "countries": [
            ("DE", "D-land", "West"),
            ("NA", "N-land", None),
            ("FR", "F-land", "West"),
        ],
        "customer": [(-1, 1), (0, None), (5, 3)],
        "orders": [(-7, 1, "O", 1.5, at(1))],
        "lineitem": [
            (0, 1, 1, "A", 1.0, at(1)),
            (3, None, None, None, None, None),
            (3, None, None, None, None, None),
            (3, 2, 1, "R", 2.0, at(1)),
            (3, 2, None, "N", 2.5, at(1)),
        ],
        "events": [(1, "{}"), (1, "{}"), (2**40, None)],
        "embeddings": [(0, [0.5, None]), (1, None), (2, [])],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
