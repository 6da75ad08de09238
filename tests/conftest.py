"""Shared fixtures for the Spark session and test input directories."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

# Table name -> (unique key column or None, other non-nullable columns).
TABLE_CONSTRAINTS = {
    "bank_snapshots": (None, "ncodpers fecha_dato"),
    "bank_scoring": (None, "ncodpers fecha_dato"),
    "integer_sequences": (None, "id"),
    "house_train": ("id", "saleprice"),
    "house_test": ("id", ""),
    "shelter_train": ("row_pos", "outcometype"),
    "shelter_test": ("row_pos", ""),
    "passenger_train": ("passengerid", "name parch pclass sex sibsp ticket survived"),
    "passenger_test": ("passengerid", "name parch pclass sex sibsp ticket"),
    "digit_train": ("row_pos", "pixels label"),
    "digit_test": ("row_pos", "pixels"),
    "molecules": ("row_pos", "descriptors"),
}


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _data_folder("sf0.1")


def _make_dirty_table(
    table: pa.Table, key_col: str | None, non_null_cols: list[str]
) -> pa.Table:
    rng = np.random.default_rng(0)
    if key_col is None:
        table = table.filter(
            ~table.select(non_null_cols).to_pandas().duplicated().to_numpy()
        )
    for i, name in enumerate(table.column_names):
        if name != key_col and name not in non_null_cols:
            null_mask = rng.random(len(table)) < 0.05
            table = table.set_column(i, name, pc.if_else(null_mask, None, table[name]))
    duplicates = table.take(np.full(len(table) // 2, len(table) // 3))
    if key_col is not None:
        new_keys = pc.max(table[key_col]).as_py() + 2**40 + np.arange(len(duplicates))
        duplicates = duplicates.set_column(0, table.field(0), pa.array(new_keys))
    table = pa.concat_tables([table, duplicates])
    return table.take(rng.permutation(len(table)))


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    """Dirty copies of the small tables, with injected nulls, random row order and skew.

    Duplicates of one row make up a third of each table. The bank snapshots also lack a whole month.
    """
    folder = tmp_path_factory.mktemp("rough")
    for name, (key_col, non_null_cols) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(Path(small, f"{name}.parquet"))
        if name == "bank_snapshots":
            table = table.filter(pc.not_equal(pc.month(table["fecha_dato"]), 10))
        pq.write_table(
            _make_dirty_table(table, key_col, non_null_cols.split()),
            folder / f"{name}.parquet",
        )
    return str(folder)
