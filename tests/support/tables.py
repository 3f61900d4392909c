"""Helpers for reading and writing data directories without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path, table, rows):
    """Write tuples as one Parquet file with the schema of ``table``."""
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(", ")]
    schema = pa.schema({name: ARROW_TYPES[data_type] for name, data_type in columns})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows):
    """Write every table to ``folder`` and return its path; tables not in ``rows`` are empty."""
    for table in TABLE_SCHEMAS:
        write_rows(f"{folder}/{table}.parquet", table, rows.get(table, []))
    return str(folder)


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_tuples(data_dir, table):
    return [tuple(record.values()) for record in read_records(data_dir, table)]


def read_output_rows(out_dir, table):
    """Read a job's output table as a list of dicts."""
    return pq.read_table(f"{out_dir}/{table}").to_pylist()


def read_file_tree(root):
    """Return the content of every file under ``root``, keyed by relative path."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}
