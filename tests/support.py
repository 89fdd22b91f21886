"""Helpers for building small test inputs and comparing results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wakeline.forest.training import ForestSettings
from wakeline.schema import MEASURES
from wakeline.sources.storage import Storage

HOUR, DAY = 3600, 86400
BASE_TIMESTAMP = 1_710_028_800.0  # 2024-03-10 00:00 UTC

REPORT_FIELDS = [
    ("mmsi", pa.int64()),
    *[(name, pa.float64()) for name in ("timestamp", *MEASURES)],
]
POSITIONS_SCHEMA = pa.schema(
    [*REPORT_FIELDS, ("source", pa.string()), ("gear", pa.string())]
)
RECEIVED_AT_FIELD = ("received_at", pa.timestamp("us", "UTC"))
FEED_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        RECEIVED_AT_FIELD,
        *REPORT_FIELDS,
        ("source", pa.string()),
    ]
)
REQUESTS_SCHEMA = pa.schema(
    [("request_id", pa.int64()), RECEIVED_AT_FIELD, ("payload", pa.string())]
)

CSV_HEADER = "mmsi,timestamp,distance_from_shore,distance_from_port,speed,course,lat,lon,is_fishing"

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=20, num_samples_per_tree=32)


def make_report(mmsi: int | None = 1, at: float = 0.0, **overrides) -> dict:
    """Build a position report with typical values, timestamped ``at`` seconds after ``BASE_TIMESTAMP``."""
    measures = dict(zip(MEASURES, (20_000.0, 30_000.0, 5.0, 90.0, 10.5, 20.5, 0.0)))
    return {
        "mmsi": mmsi,
        "timestamp": BASE_TIMESTAMP + at,
        **measures,
        "source": "panel",
        "gear": "trawlers",
        **overrides,
    }


def make_fleet_reports(
    num_vessels: int, num_days: int, first_day: int = 0
) -> list[dict]:
    """Build three reports per vessel per day, with small random variations to simulate a normal fleet."""
    rng = np.random.default_rng([num_vessels, num_days])
    return [
        make_report(
            mmsi,
            day * DAY + hour * HOUR,
            speed=rng.uniform(4, 6),
            distance_from_port=rng.normal(30_000, 500),
        )
        for mmsi in range(1, num_vessels + 1)
        for day in range(first_day, first_day + num_days)
        for hour in (3, 9, 15)
    ]


def to_csv_lines(reports: Iterable[dict]) -> list[str]:
    """Format the reports as the lines of a CSV upload, including the header."""
    return [
        CSV_HEADER,
        *(
            ",".join(str(report[name]) for name in CSV_HEADER.split(","))
            for report in reports
        ),
    ]


def make_arrival_time(at: float) -> datetime:
    return datetime.fromtimestamp(BASE_TIMESTAMP + at, UTC)


def make_delivery(
    delivery_id: int,
    mmsi: int | None = 1,
    at: float = 0.0,
    delay: float = 0.0,
    **overrides,
) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": make_arrival_time(at + delay),
        **make_report(mmsi, at, **overrides),
    }


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = POSITIONS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def write_parquet(
    path: Path, rows: Iterable[dict], schema: pa.Schema | None = None
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_text(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_rename(when: Callable[[str], bool]) -> Iterator[None]:
    """Simulate a crash just before a rename to a path matching ``when``, and assert that the block raises."""
    original_move = Storage.move

    def move_or_fail(storage: Storage, source: str, target: str) -> None:
        if when(target):
            raise RuntimeError("stopped by the test")
        original_move(storage, source, target)

    with mock.patch.object(Storage, "move", move_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB, loading the Parquet tables it references from ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles within a tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return float((positive > negative).mean() + (positive == negative).mean() / 2)


def assert_outliers_score_high(
    vectors: pd.DataFrame, scores: pd.Series, centroid: pd.Series | None = None
) -> None:
    """Assert that scores are finite and non-negative, and the 1% of rows farthest from the centroid have a median above p90."""
    assert np.isfinite(scores).all() and (scores >= 0).all()
    squared_distances = (
        (vectors - (vectors.mean() if centroid is None else centroid)) ** 2
    ).sum(axis=1)
    outlier_index = squared_distances.nlargest(max(1, len(vectors) // 100)).index
    assert scores[outlier_index].median() > scores.quantile(0.9)


def standardise(vectors: pd.DataFrame) -> pd.DataFrame:
    return ((vectors - vectors.mean()) / vectors.std()).fillna(0)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute the query and return each shuffle's row count, to three significant digits, in top-down plan order."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    final_plan = explain_output.getvalue().partition("== Initial Plan ==")[0]
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", final_plan)
    ]


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (
            (0,)
            if value is None
            else (1, f"{value + 0.0:.13g}" if isinstance(value, float) else value)
        )

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: tuple(map(sort_key, row)),
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, rel_tol=tolerance / 1000, abs_tol=tolerance
        )
    return actual == expected
