"""Helpers for building small test inputs and comparing results."""

import csv
import io
import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showloom import schema
from showloom.sources.warehouse import Warehouse
from showloom.specs import load_spec

HEADER = ",".join(schema.CSV_HEADER)

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def title(show_id: str | None, **values: object) -> dict:
    """Build a valid raw title row, overriding the defaults with the given values."""
    return {
        "show_id": show_id,
        "show_type": "Movie",
        "title": f"Title {show_id}",
        "director": "Ana",
        "cast_list": "Bo",
        "country": "Norland",
        "date_added": "March 3, 2020",
        "release_year": 2019,
        "rating": "PG",
        "duration": "90 min",
        "listed_in": "Sagas",
        "description": "A story.",
        **values,
    }


def make_change(
    change_id: int,
    hour: int,
    show_id: str | None,
    kind: str = "upsert",
    delay: float = 0,
    **values,
) -> dict:
    """Build a change event that occurs `hour` hours into 2025 and is received `delay` hours later."""
    changed_at = datetime(2025, 1, 1) + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
        **({"show_id": show_id} if kind == "delete" else title(show_id, **values)),
    }


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    spark_schema: StructType = schema.TITLES_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def write_parquet(
    path: Path, rows: Iterable[Mapping], spark_schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, spark_schema), path)


def _to_arrow_table(rows: Iterable[Mapping], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def csv_text(rows: Iterable[Mapping], **writer_options: object) -> str:
    """Serialize raw rows to CSV text with a header."""
    buffer = io.StringIO()
    csv.writer(buffer, **writer_options).writerows(
        [schema.CSV_HEADER, *(row.values() for row in rows)]
    )
    return buffer.getvalue()


def write_files(directory: Path, contents: Mapping[str, str]) -> None:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())


def interrupt_at_each_statement(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], object]
) -> Iterator[bool]:
    """Run a job repeatedly, interrupting it before its first catalog statement, then its second, and so on.

    Yields whether the job completed after each attempt. Only the last attempt completes.
    """
    original_change = Warehouse._change
    for max_statements in itertools.count():
        statement_budget = iter(range(max_statements))

        def change_or_interrupt(warehouse: Warehouse, statement: str) -> None:
            if next(statement_budget, None) is None:
                raise InterruptedError("A stop made up for the test.")
            original_change(warehouse, statement)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(Warehouse, "_change", change_or_interrupt)
                job()
        except InterruptedError:
            yield False
        else:
            yield True
            return


def fail_once(method: Callable, table: str, afterwards: bool = False) -> Callable:
    """Wrap a Warehouse method so its first call for `table` fails, before or after the method runs."""
    failures = [OSError("A failure made up for the test.")]

    def wrapper(
        warehouse: Warehouse, name: str, *args: object, **kwargs: object
    ) -> object:
        if name != table or not failures:
            return method(warehouse, name, *args, **kwargs)
        if afterwards:
            method(warehouse, name, *args, **kwargs)
        raise failures.pop()

    return wrapper


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run a query and return the given metric for each matching operator in its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == operator:
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += map(children.apply, range(children.size()))
    return values


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def run_spec(name: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL spec in DuckDB and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(load_spec(name))
        types = [
            _DUCKDB_TYPES.get(str(column_type), str(column_type))
            for column_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_spec(df: DataFrame, name: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_spec(name, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
