"""Tests for the CLI and Spark session configuration."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from smeltery.cli import main, get_named_queries
from smeltery.errors import PermanentError
from smeltery.plans.ingest import REFRESHED_GOLD_SQL
from smeltery.plans.steps import CUSTOMERS_BY_COUNTRY_SQL
from smeltery.session import get_storage_settings
from smeltery.sources.lake import BRONZE, CHANGE_FEED, GOLD, SILVER, USAGE, control_of
from smeltery.sources.scratch import create_scratch_folder
from tests.support import assert_matches_sql


def test_imports_and_refreshes_existing_lake(lake, small_tables, capsys):
    main(["import", lake.root, BRONZE, f"{small_tables}/bronze_customers.parquet"])
    main(
        [
            "import",
            lake.root,
            control_of("customers"),
            f"{small_tables}/ingest_control.parquet",
        ]
    )
    main(["refresh", lake.root, f"{small_tables}/source_customers.parquet"])
    assert_matches_sql(lake[GOLD].read(), REFRESHED_GOLD_SQL, small_tables)
    main(
        [
            "sql",
            lake.root,
            "SELECT sum(customers) AS everyone FROM gold_customers_summary",
        ]
    )
    assert f"{lake[SILVER].count()}|" in capsys.readouterr().out


def test_every_lake_command_runs(lake, small_tables, tmp_path):
    source_path = f"{small_tables}/source_customers.parquet"
    feed_path = f"{small_tables}/customer_feed.parquet"
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "feed.parquet").write_bytes(Path(feed_path).read_bytes())
    (tmp_path / "export.jsonl").write_text('{"id": 1}\n')
    for command, *args in [
        ["ingest-all", "--table", "customers", source_path, "id"],
        ["ingest", source_path, "--changed-by", "updated_at"],
        ["backfill", source_path],
        ["load-exports", str(tmp_path / "export.jsonl"), "jsonl"],
        ["check", "--rule", "no_at_sign", "email NOT LIKE '%@%'"],
        ["silver", "--cleansed"],
        ["repair", source_path],
        ["gold"],
        ["apply-changes", feed_path],
        ["publish-loads", feed_path],
        ["history"],
        ["history", "--feed", feed_path],
        ["gold", "--marts", "country_moves"],
        ["stream", "ingest", str(tmp_path / "inbox")],
        ["compact"],
        ["compact-files", SILVER],
        ["import", USAGE, f"{small_tables}/usage_events.parquet"],
        ["purge-usage", "--date", "2025-07-01"],
        ["erase", feed_path],
        ["migrate", str(tmp_path / "moved"), "--format", "orc"],
    ]:
        main([command, lake.root, *args])
    assert lake[CHANGE_FEED].count() > 0
    assert lake[GOLD].read().groupBy().sum().first()[0] == lake[SILVER].count()


def test_refreshes_and_rolls_back_table_from_refinement_spec_file(
    lake, small_tables, tmp_path
):
    orders_spec = {
        "name": "orders",
        "keys": ["o_orderkey"],
        "order_by": ["o_orderdate"],
        "rules": {"free": "o_totalprice <= 0"},
        "groups": ["o_orderstatus"],
    }
    (tmp_path / "orders.json").write_text(json.dumps(orders_spec))
    refinement_args = ["--refinement", str(tmp_path / "orders.json")]
    main(["refresh", lake.root, f"{small_tables}/orders.parquet", *refinement_args])
    sql = "SELECT o_orderstatus, count(*) AS row_count FROM orders WHERE o_orderkey > 0 GROUP BY 1"
    assert_matches_sql(lake["gold/orders_summary"].read(), sql, small_tables)
    main(["withdraw", lake.root, *refinement_args])
    assert lake["gold/orders_summary"].count() == 0 and not lake[SILVER].exists()


def test_named_query_writes_result(spark, small_tables, tmp_path):
    main(
        [
            "query",
            "customers_by_country",
            small_tables,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, CUSTOMERS_BY_COUNTRY_SQL, small_tables)
    assert all(query.__doc__ for query in get_named_queries().values())


def test_storage_settings_come_from_the_environment_only():
    assert get_storage_settings({}) == {}
    # The endpoint and credentials are dummy values.
    settings = get_storage_settings(
        {
            "S3_ENDPOINT": "http://store.example",
            "S3_ACCESS_KEY": "k",
            "S3_SECRET_KEY": "s",
        }
    )
    assert {
        name.removeprefix("spark.hadoop.fs.s3a."): v for name, v in settings.items()
    } == {
        "endpoint": "http://store.example",
        "access.key": "k",
        "secret.key": "s",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
    }


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, tmp_path):
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(PermanentError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
    mock_spark.conf["spark.checkpoint.dir"] = str(tmp_path)
    assert Path(create_scratch_folder(mock_spark, "test")).parent == tmp_path
