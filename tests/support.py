"""Helpers for writing test tables, reading them without Spark, and comparing results."""

import csv
import math
import tracemalloc
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from coatcast.functions.columns import label_column
from coatcast.settings import COLOURS, COMPOSITES
from coatcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<tinyint>": pa.list_(pa.int8()),
}


def snp_id(site: dict) -> str:
    return f"{site['chrom']}:{site['pos']}[canFam4]{site['ref_allele']},{site['alt_allele']}"


def write_table(
    folder: Path | str, name: str, rows: list[dict], parts: int = 1
) -> None:
    """Append rows to a table in ``folder``, split across ``parts`` new Parquet files."""
    fields = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    }
    if name == "phenotypes":
        fields |= {
            label_column(trait).lower(): pa.int32() for trait in COLOURS + COMPOSITES
        }
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    for part in range(parts):
        table = pa.Table.from_pylist(rows[part::parts], pa.schema(fields))
        pq.write_table(table, path / f"{len(list(path.iterdir())):03d}.parquet")


@cache
def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def read_text_lines(path: Path | str) -> list[list[str]]:
    """Return the lines of each part file in a text output directory."""
    return [
        part.read_text().splitlines()
        for part in sorted(Path(str(path).removeprefix("file:")).rglob("part-*"))
    ]


def read_tsv_rows(path: Path | str, **types: Callable[[str], object]) -> list[dict]:
    """Read TSV output rows in write order, casting the columns in ``types`` and mapping their NA values to None."""
    rows = [
        row
        for part in read_text_lines(path)
        for row in csv.DictReader(part, delimiter="\t")
    ]
    return [
        row
        | {
            name: None if row[name] == "NA" else cast(row[name])
            for name, cast in types.items()
        }
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, with identical column order and floats within a relative tolerance."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def measure_peak_memory_mb[T](func: Callable[[], T]) -> tuple[T, float]:
    """Call ``func`` and return its result with the peak Python and NumPy memory usage in megabytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def _row_sort_key(row: dict) -> tuple:
    non_floats = [str(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance) or (
            abs(actual - expected) < 1e-14 < 1e-10 <= abs(expected)
        )
    return actual == expected
