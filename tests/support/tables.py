"""Helpers for converting small tables between Python rows, Parquet files, Spark and DuckDB."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from maitre.schemas import BUSINESS_KEYS, FOREIGN_KEYS, SCHEMAS, ForeignKey

Rows = list[dict]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(38,2)": pa.decimal128(38, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    columns = (column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict | tuple]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, Rows]:
    paths = {name: Path(data_dir, f"{name}.parquet") for name in SCHEMAS}
    return {
        name: pq.read_table(path).to_pylist() if path.exists() else []
        for name, path in paths.items()
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def bag(rows: DataFrame | Iterable[dict | tuple], *columns: str) -> Counter:
    """Return rows, or selected columns, as a multiset, rounding floats to 11 significant digits."""
    if isinstance(rows, DataFrame):
        rows = collect_rows(rows)
    if columns:
        rows = ([row.get(name) for name in columns] for row in rows)
    return Counter(map(_to_hashable, rows))


def assert_same_tables(
    actual, expected: Mapping[str, Rows], table_names: Iterable[str]
) -> None:
    for name in table_names:
        assert bag(actual[name]) == bag(expected[name], *actual[name].columns), name


def with_consecutive_new_ids(
    tables: dict[str, Rows], existing: dict[str, Rows]
) -> dict[str, Rows]:
    """Renumber ids above the ``existing`` maximum consecutively, preserving their order."""
    renumbered = {name: [dict(row) for row in rows] for name, rows in tables.items()}
    foreign_keys = [*FOREIGN_KEYS, ForeignKey("reservation_items", "menu_id", "menu")]
    for name in BUSINESS_KEYS.keys() & tables.keys():
        max_id = max(row["id"] for row in existing[name])
        new_ids = sorted(row["id"] for row in tables[name] if row["id"] > max_id)
        id_mapping = {old: new for new, old in enumerate(new_ids, max_id + 1)}
        references = [
            (child, column) for child, column, parent in foreign_keys if parent == name
        ]
        for table, column in [(name, "id"), *references]:
            for row in renumbered.get(table, []):
                row[column] = id_mapping.get(row[column], row[column])
    return renumbered


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
