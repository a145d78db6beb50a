"""Test column pruning and predicate pushdown in query plans."""

import re

import pytest

from feedweir.cli import discover_queries
from tests.support import sample_dir


@pytest.fixture
def plan(spark, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(name: str) -> str:
        discover_queries()[name](spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, columns",
    [
        ("sensor_silences", {"sensor_id", "time_nano"}),
        ("pollution_rolling_mean", {"station_id", "time_date", "pm25"}),
        ("ingest_row_audit", {"time_date", "time_nano", "source_key"}),
        ("order_daily_report", {"received_at", "body"}),
    ],
)
def test_columns_are_pruned(plan, name, columns):
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_bucket_and_prefix_filters_are_pushed_down(plan):
    [filters] = re.findall(r"PushedFilters: (.*)", plan("csv_schema_report"))
    assert "EqualTo(bucket_name,landing)" in filters
    assert "StringStartsWith(object_key,raw/sensor/)" in filters


def test_copy_planning_prunes_content_column(plan):
    assert "content" not in plan("rebase_key")
