"""Helpers for comparing Spark results against DuckDB and NumPy references."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name} differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    left, right = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert ``df`` to a pandas DataFrame sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def to_matrix(column: pd.Series) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix."""
    return np.stack(column.to_numpy()).astype(float)


def read_report(output_dir: Path, name: str) -> list[dict]:
    """Read the rows of a job's report called ``name``."""
    files = sorted((output_dir / "reports" / name).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def read_predictions(output_dir: Path) -> tuple[str, list[list[str]]]:
    """Return the shared header line and the data rows of a job's prediction CSV files."""
    files = [
        file.read_text().splitlines()
        for file in (output_dir / "predictions").glob("part-*")
    ]
    (header,) = {lines[0] for lines in files}
    return header, [row for lines in files for row in csv.reader(lines[1:])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def fit_reference_ridge(features: np.ndarray, labels: np.ndarray, alpha: float):
    """Fit ridge regression by augmented least squares and return a prediction function."""
    means = features.mean(axis=0)
    num_features = features.shape[1]
    design = np.vstack([features - means, np.sqrt(alpha) * np.eye(num_features)])
    weights = np.linalg.lstsq(
        design, np.append(labels - labels.mean(), np.zeros(num_features))
    )[0]
    return lambda x: (x - means) @ weights + labels.mean()


def read_table(input_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet input table into pandas."""
    return pd.read_parquet(Path(input_dir, f"{name}.parquet"))
