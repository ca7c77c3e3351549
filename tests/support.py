"""Helpers for building small input datasets and comparing results."""

import datetime
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tractlens.schemas import INPUT_SCHEMAS

DEFAULT_LOAN = {
    "record_num_sf_ctf": 1,
    "enterprise": 1,
    "state_fips": 17,
    "county_fips": 31,
    "cbsa_metro_code": 16980,
    "tract_2020": 100,
    "income_annual": 90000,
    "ltv": 80,
    "dti_cat": 36,
    "rate_orig": 6.5,
    "upb_orig": 240000,
    "property_value": 300000,
    "term_orig": 360,
    "purpose_ctf": 1,
    "tract_minority_pct": 25,
    "tract_income_med": 70000,
    "tract_income_ratio": 1,
    "area_concentrated_poverty": 0,
    "area_high_opp": 0,
    "race1_borr": 5,
    "ethnicity_borr": 2,
    "sex_borr": 1,
    "age_borr_cat": 3,
    "fthb": 2,
}


def make_loan(**overrides) -> dict:
    """Return the default loan record with the given column overrides."""
    return DEFAULT_LOAN | overrides


def make_correction(
    correction_id: int, day: float, kind: str = "upsert", delay=0.0, **overrides
) -> dict:
    """Build a correction issued ``day`` days into 2025 and received ``delay`` days later."""
    issued_at = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=day
    )
    record = make_loan(**overrides)
    if kind == "delete":
        record = {name: record[name] for name in ("enterprise", "record_num_sf_ctf")}
    return record | {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "received_at": issued_at + datetime.timedelta(days=delay),
        "change_kind": kind,
    }


def make_unit_square(x: float, y: float) -> list[tuple[float, float]]:
    """Return the clockwise ring of a unit square with its south-west corner at ``(x, y)``."""
    return [(x, y), (x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)]


def make_file_lines(files: dict[str, Sequence[str]]) -> list[tuple]:
    """Build ``loan_file_lines`` rows from a mapping of file name to lines."""
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named input's schema. Missing columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        [
            {
                k: Decimal(str(v)) if k in decimal_columns and v is not None else v
                for k, v in row.items()
            }
            for row in records
        ],
        schema,
    )


def make_wide_table(headers: Sequence[str], regions: Sequence[tuple]) -> pa.Table:
    """Build a wide-format delinquency release from one ``(fips_code, *values)`` per region."""
    id_columns = ["region_type", "state_abbr", "region_name", "fips_code"]
    schema = pa.schema(
        [(n, pa.string()) for n in id_columns] + [(n, pa.float64()) for n in headers]
    )
    rows = [
        dict(zip(schema.names, ("County", "IL", "Somewhere", *row))) for row in regions
    ]
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write tables (rows or Arrow tables) to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def land(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a new Parquet file to a table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path and rename, so a stream never reads a partial file.
    temp_path = data_dir / "_draft"
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / f"{file_index:03d}.parquet")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    # Sort by non-float columns first, so rounding error cannot misalign the compared rows.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows in any row order, comparing doubles to seven digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    got, wanted = ([f"{f.name} {f.type}" for f in t.schema] for t in (actual, expected))
    assert got == wanted, f"columns {got} are not {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        # Absolute tolerance covers cancellation error; tiny probabilities use only the relative one.
        abs_tol = 0 if 0 < abs(wanted) < 1e-20 else 1e-10
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=abs_tol)
    return got == wanted
