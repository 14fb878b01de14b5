"""Shared test helpers for configuring Spark, building small DataFrames and files, and comparing results."""

import io
import math
import os
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itinera.session import build_session
from itinera.sql_equivalents import with_shared_ctes

FLOW_SCHEMA = "date_time timestamp_ntz, start_id string, end_id string, n_crisis bigint, n_baseline bigint"
MONDAY = datetime(2024, 2, 5)

Rows = DataFrame | pa.Table | Iterable[tuple]


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local session in a time zone with a DST transition within the test data's date range."""
    spark_conf = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Europe/Rome",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a killed job."""


def inject_write_failure(
    target_class: type,
    method_name: str,
    before: str | None = None,
    after: str | None = None,
) -> AbstractContextManager:
    """Patch a write method to raise ``Stop`` immediately before or after it writes the given table."""
    original_write = getattr(target_class, method_name)

    def write_or_fail(self, table, *args, **kwargs):
        result = (
            None if table == before else original_write(self, table, *args, **kwargs)
        )
        if table in (before, after):
            raise Stop
        return result

    return mock.patch.object(target_class, method_name, write_or_fail)


def sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(day: int, hour: int = 0) -> datetime:
    """Return the timestamp at the given day and hour offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(days=day, hours=hour)


def date_for_day(day: int) -> date:
    return at(day).date()


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tree(root: Path, files: Mapping[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"""CREATE VIEW "{table_path.stem}" AS SELECT * FROM '{file_pattern}'"""
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def query_cleaned_tables(folder: str, statement: str) -> list[tuple]:
    """Query the cleaned-table CTEs shared by the SQL equivalents and return the rows."""
    return collect_rows(run_sql(folder, with_shared_ctes(statement)))


def great_circle_km(one: tuple[float, float], other: tuple[float, float]) -> float:
    """Compute the great-circle distance in km between two (latitude, longitude) points from their chord length."""
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, one), map(math.radians, other))
    ]
    return 2 * 6371 * math.asin(math.dist(*unit_vectors) / 2)


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    return non_numeric, [value for value in row if isinstance(value, (int, float))]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, statement: str
) -> None:
    """Assert that the result has the same column names, types and rows as the SQL statement's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, statement)
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]}, expected {schemas[1]}"
    assert_rows_equal(actual, expected)
