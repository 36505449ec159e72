"""Read and write input tables and inject data quality issues, without Spark."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from countyworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from Monday, 5 October 2020, 00:00 UTC."""
    return datetime(2020, 10, 5, tzinfo=timezone.utc) + timedelta(
        days=days, minutes=minutes
    )


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.replace("`", "").split() for column in SCHEMAS[table].split(","))
    return pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})


def read_rows(location, table: str) -> list[dict]:
    return pq.read_table(f"{location}/{table}.parquet").to_pylist()


def append_rows(location, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new part file, simulating newly arrived data."""
    table_dir = Path(location) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table)), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(part_path)


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    assert set(rows_by_table) <= set(SCHEMAS)
    for table in SCHEMAS:
        append_rows(output_dir, table, rows_by_table.get(table, []))
    return str(output_dir)


def run_sql(location, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(location) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN; without can_have_nan, DuckDB would use them to optimize away range checks.
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return connection.sql(statement).to_arrow_table()


def write_dirty_copy(source_dir: Path, output_dir: Path, seed: int = 7) -> str:
    """Copy all tables, injecting nulls, non-finite numbers, tied timestamps, duplicates and key skew."""
    rng = random.Random(seed)
    rows = {table: read_rows(source_dir, table) for table in SCHEMAS}
    geoids = [county["county_fips_code"] for county in rows["county_boundaries"]]
    hot_keys = {
        "case_reports": ("fips", int(geoids[0])),
        "death_counts": ("fips_code", int(geoids[0])),
        "care_facilities": ("fips", int(geoids[0])),
        "county_neighbors": ("fipscounty", geoids[0]),
        "physician_history": ("county_fips_code", geoids[0]),
        "landed_files": ("bucket_name", "hot bucket"),
    }
    for table, (column, value) in hot_keys.items():
        for row in rng.sample(rows[table], len(rows[table]) // 3):
            row[column] = value

    timestamp_columns = {
        "case_reports": "ingestion_time",
        "physician_history": "ingestion_time",
        "landed_files": "landed_at",
    }
    for table, column in timestamp_columns.items():
        for row in rows[table]:
            row[column] = row[column].replace(
                minute=rng.choice([0, 1, 2, 30]), second=0, microsecond=0
            )

    non_nullable_columns = {
        "case_reports": {"ingestion_time"},
        "death_counts": set(),
        "care_facilities": set(),
        "county_neighbors": set(),
        "county_boundaries": {"county_fips_code", "state_fips_code"},
        "income_history": {"geoid", "year", "ingestion_time"},
        "physician_history": {"ingestion_time"},
        "source_responses": {"address"},
    }
    rows["income_history"] = list(
        {tuple(row.values()): row for row in rows["income_history"]}.values()
    )
    for table, required_columns in non_nullable_columns.items():
        for row in rows[table]:
            for column, value in row.items():
                if column not in required_columns and rng.random() < 0.06:
                    invalid_values = [None, float("nan"), float("inf"), -float("inf")]
                    row[column] = (
                        rng.choice(invalid_values) if isinstance(value, float) else None
                    )

    for table in sorted(
        set(rows)
        - {"county_boundaries", "landed_files", "landed_workbooks", "source_responses"}
    ):
        rows[table] += rng.choices(rows[table], k=len(rows[table]) // 5)
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return write_tables(output_dir, rows)
