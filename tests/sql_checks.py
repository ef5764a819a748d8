"""Helpers for running each query's reference SQL in DuckDB and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.plans import equivalent_sql
from offerloom.sources.schemas import SCHEMAS


class SqlResults:
    """Compute and cache reference SQL results for one input directory."""

    def __init__(self, folder):
        self._database = duckdb.connect()
        self._computed = set()
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                self._database.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def result(self, query_name: str) -> pa.Table:
        for step, sql in equivalent_sql.steps(query_name).items():
            if step not in self._computed:
                self._database.execute(f"CREATE TABLE {step} AS {sql}")
                self._computed.add(step)
        return pa.table(self._database.table(query_name))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            matches = np.isclose(
                actual[name].to_numpy(), expected[name].to_numpy(), tolerance, tolerance
            )
        else:
            matches = pc.fill_null(
                pc.equal(actual[name], expected[name]), False
            ).to_numpy()
        matches = (
            matches
            | pc.and_(actual[name].is_null(), expected[name].is_null()).to_numpy()
        )
        if not matches.all():
            first_mismatch = [int(matches.argmin())]
            raise AssertionError(
                f"{name} differs in {np.count_nonzero(~matches)} rows: "
                f"{actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"
            )
