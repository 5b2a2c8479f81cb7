"""Compare Spark results with DuckDB's over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.sources.schemas import SOURCE_TABLES


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, including duplicates, and return the row count."""
    connection = connect(source_dir)
    return assert_tables_equal(
        result_df.toArrow(), connection.sql(sql).to_arrow_table()
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> int:
    """Assert that doubles match within a tolerance and all other values match exactly. Return the row count."""
    assert list(zip(actual.column_names, map(_type_name, actual.schema.types))) == list(
        zip(expected.column_names, map(_type_name, expected.schema.types))
    )
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in double_cols
    )
    connection = duckdb.connect()
    connection.register("actual", actual)
    connection.register("expected", expected)
    extra, missing = (
        connection.sql(
            f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} ORDER BY ALL"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} lacking: {missing[:2]}"
    for name in double_cols:
        actual_values, expected_values = (
            np.array(
                connection.sql(
                    f'SELECT "{name}" FROM {table} ORDER BY {exact_cols}'
                ).fetchall(),
                dtype=float,
            )
            for table in ("actual", "expected")
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
    return actual.num_rows


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
