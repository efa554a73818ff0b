"""Helpers for comparing a job's result with its DuckDB reference query or other expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crosstally.statements import load_statement
from crosstally.workspace import TABLES


def run_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for physical_name, _ in TABLES.values():
            path = Path(data_dir, f"{physical_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaN values.
                connection.execute(
                    f"CREATE VIEW {physical_name} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            assert not mismatches[:3], f"{len(mismatches)} values differ in {name}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: table[name] for name in table.column_names}
    columns |= {
        name: column.cast(pa.int64())
        for name, column in columns.items()
        if pa.types.is_timestamp(column.type)
    }
    exact_cols = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    # The offset keeps decimal values away from rounding boundaries, where floating-point error could reorder rows.
    quantized_cols = {
        name: pc.floor(pc.add(pc.multiply(c, 1e6), 0.377))
        for name, c in columns.items()
        if name not in exact_cols
    }
    sort_keys = pa.table(
        exact_cols
        | quantized_cols
        | {f"{name} in full": columns[name] for name in quantized_cols}
    )
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
