"""Shared test helpers."""

import hashlib
import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.session import build_session
from feedweir.sources.object_store import ObjectStore
from feedweir.sources.tables import SCHEMAS


def start_spark(checkpoint_dir: Path) -> SparkSession:
    """Start a local session with task retries and a non-UTC time zone to expose time zone bugs."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("feedweir-tests", "local[*,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows, treating naive datetimes as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or a raw table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[tuple], name: str) -> None:
    """Write rows of the raw table ``name`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), path)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` contains exactly the expected rows, ignoring order."""
    actual = collect_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, collect_sorted_rows(expected))


def put_all(store: ObjectStore, bucket: str, files: dict[str, bytes]) -> None:
    for key, content in files.items():
        store.put(bucket, key, content)


def read_files(directory: Path | str) -> dict[str, bytes]:
    """Recursively read files into a dict keyed by relative path, without using feedweir."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files in a date-partitioned table."""
    return {
        str(path.relative_to(table_dir))
        for path in Path(table_dir).glob("date=*/*.parquet")
    }


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def interrupted(
    owner, name: str, when=lambda *args: True, before_stop=lambda *args: None
):
    """Inject a crash into calls to ``owner.name`` that match ``when``; assert the block raises."""
    original = getattr(owner, name)

    def maybe_crash(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        before_stop(*args)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, name, maybe_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
