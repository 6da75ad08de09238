"""Models that are made of parts, such as forests, networks and kernel machines.

``structure/`` describes the parts in JSON and ``arrays/`` holds their numbers as Parquet. Loading
builds only classes that the caller allows, so it never runs stored code.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tabwright.models.base import LinearModel, Target
from tabwright.models.boosting import BoostedTrees
from tabwright.models.forest.model import Bagging, ForestModel, Level, Trees
from tabwright.models.mapped import FourierMap, LandmarkMap, MappedModel, MappedVariants
from tabwright.models.network import NetworkModel
from tabwright.models.per_target import PerTargetModel
from tabwright.operators.scale import Scaler
from tabwright.runtime import small_table
from tabwright.sources.model_store import read_record, write_record

MODEL_COMPONENT_CLASSES = (
    Bagging,
    BoostedTrees,
    ForestModel,
    FourierMap,
    LandmarkMap,
    Level,
    LinearModel,
    MappedModel,
    MappedVariants,
    NetworkModel,
    PerTargetModel,
    Scaler,
    Target,
    Trees,
)
CHUNK_BYTES = 1 << 20
_CHUNK_SCHEMA = "number int, start long, content binary"


def _serialize(part: object, arrays: list[np.ndarray]) -> Any:
    """``part`` as plain values. Its arrays are appended to ``arrays`` and named by position."""
    if isinstance(part, np.generic):
        return part.item()
    if part is None or isinstance(part, int | float | str):
        return part
    if isinstance(part, list):
        return [_serialize(item, arrays) for item in part]
    if isinstance(part, np.ndarray) and not part.dtype.hasobject:
        arrays.append(part)
        fields = {
            "number": len(arrays) - 1,
            "dtype": part.dtype.str,
            "shape": list(part.shape),
        }
    elif isinstance(part, Broadcast):
        fields = {"value": part.value}
    elif isinstance(part, dict):
        fields = {"items": [list(pair) for pair in part.items()]}
    elif isinstance(part, tuple):
        fields = part._asdict() if hasattr(part, "_asdict") else {"items": list(part)}
    elif is_dataclass(part):
        fields = vars(part)
    else:
        raise TypeError(f"a model that holds a {type(part).__name__} cannot be saved")
    described = {name: _serialize(value, arrays) for name, value in fields.items()}
    return {"kind": type(part).__name__, "fields": described}


def _deserialize(described: Any, builders: Mapping[str, Callable[..., Any]]) -> Any:
    if isinstance(described, list):
        return [_deserialize(item, builders) for item in described]
    if not isinstance(described, dict):
        return described
    if described["kind"] not in builders:
        raise ValueError(
            f"the saved model holds a {described['kind']}, which is not allowed"
        )
    fields = {
        name: _deserialize(value, builders)
        for name, value in described["fields"].items()
    }
    return builders[described["kind"]](**fields)


def save_composite(spark: SparkSession, folder: str, model: object) -> None:
    """Save dataclasses, containers and arrays, nested in any way, into a new ``folder``.

    The structure is written last, so a stopped save never looks complete. Models that hold a
    table or an MLlib model raise a ``TypeError`` before anything is written.
    """
    arrays: list[np.ndarray] = []
    structure = _serialize(model, arrays)
    chunks = (
        (number, start, content[start : start + CHUNK_BYTES])
        for number, content in enumerate(array.tobytes() for array in arrays)
        for start in range(0, len(content), CHUNK_BYTES)
    )
    small_table(spark, chunks, _CHUNK_SCHEMA).write.parquet(f"{folder}/arrays")
    write_record(spark, f"{folder}/structure", {"model": structure})


def load_composite(
    spark: SparkSession, folder: str, parts: Sequence[type] = MODEL_COMPONENT_CLASSES
) -> Any:
    """What ``save_composite`` stored, bit for bit. It may consist only of the classes ``parts``."""
    record = read_record(spark, f"{folder}/structure")
    if record is None:
        raise FileNotFoundError(f"{folder} holds no completely saved model")
    contents: dict[int, bytearray] = {}
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(f"{folder}/arrays")
    for number, _, content in sorted(chunks.collect()):
        contents.setdefault(number, bytearray()).extend(content)

    def array(number: int, dtype: str, shape: list[int]) -> np.ndarray:
        return np.frombuffer(contents.get(number, b""), dtype).reshape(shape)

    builders = {
        "ndarray": array,
        "Broadcast": spark.sparkContext.broadcast,
        "dict": lambda items: dict(items),
        "tuple": lambda items: tuple(items),
        **{part.__name__: part for part in parts},
    }
    return _deserialize(record["model"], builders)
