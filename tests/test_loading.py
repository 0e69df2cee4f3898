"""Tests for databases, export files and generated sign-ups. All rows and keys are synthetic."""

import re
from dataclasses import replace
from uuid import uuid4

import pytest

from smeltery.customers import CUSTOMER_SCHEMA
from smeltery.jobs.refresh import refresh
from smeltery.plans.loading import generate_customers
from smeltery.sources.files import read_dataset
from smeltery.sources.generator import generate_signups
from smeltery.sources.lake import BRONZE, LANDED
from tests.support import assert_rows_equal, at

REQUEST_SCHEMA = "request_no long, name string, email string, country string"


@pytest.fixture
def table():
    return f"t{uuid4().hex}"


def test_generated_signups_are_well_formed_and_varied(spark, sample_tables):
    rows = generate_customers(spark, sample_tables).collect()
    request_count = read_dataset(spark, sample_tables, "signup_requests").count()
    assert sorted(row.row_no for row in rows) == list(range(1, request_count + 1))
    for row in rows:
        assert re.fullmatch(r"\w{2,40} \w{2,40}", row.name)
        assert re.fullmatch(r"[^@\s]{1,40}@[^@\s]{1,40}\.example", row.email)
        assert re.fullmatch("[A-Z]{2}", row.country)
    assert len({row.email for row in rows}) >= request_count / 2
    assert len({row.country for row in rows if row.row_no <= 100}) >= 10


def test_generated_signups_depend_only_on_seed_and_row_number(spark):
    signups_df = generate_signups(spark, 50, seed=1)
    assert_rows_equal(
        generate_signups(spark, 999, seed=1).where("row_no <= 50"), signups_df
    )
    assert signups_df.intersect(generate_signups(spark, 50, seed=2)).isEmpty()
    assert generate_signups(spark, 0, seed=1).isEmpty()
