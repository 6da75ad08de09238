"""Arithmetic on small arrays such as class probabilities, series windows and feature vectors."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Return the sum of the array elements."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def elementwise_sum(column: str, size: int) -> Column:
    """Aggregate function: return the element-wise sum of arrays of length ``size``."""
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)])


def array_literal(values: np.ndarray) -> Column:
    """Convert a vector or matrix of finite doubles to an array literal in a single JVM call."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), schema)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def argmax(values: Column) -> Column:
    """Return the 0-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def normalize(values: Column) -> Column:
    """Scale non-negative elements to sum to 1. An all-zero array is returned unchanged."""
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.when(
            total > 0, F.transform(values, lambda v: v / total)
        ).otherwise(values),
    )


def take_last(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or null if the array is shorter."""
    return F.when(F.size(values) >= count, F.slice(values, -count, count))


def drop_last(values: Column) -> Column:
    """Return the array without its last element."""
    return F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0)))


def adjacent_differences(values: Column) -> Column:
    """Return the first-order differences, ``values[i + 1] - values[i]``."""
    lagged = drop_last(values)
    return F.zip_with(F.slice(values, 2, F.size(lagged)), lagged, lambda a, b: a - b)


def longest_run(values: Column) -> Column:
    """Return the first longest run of equal strings as a struct of ``value`` and ``count``.

    On a sorted array this is the mode, with ties broken by sort order.
    """

    def make_run(value: Column, count: Column) -> Column:
        return F.struct(value.alias("value"), count.alias("count"))

    def update_state(state: Column, value: Column) -> Column:
        last, best = state["last"], state["best"]
        count = F.when(last["value"] == value, last["count"] + 1).otherwise(1)
        current = make_run(value, count)
        new_best = F.when(count > best["count"], current).otherwise(best)
        return F.struct(current.alias("last"), new_best.alias("best"))

    empty_run = make_run(F.lit(None).cast("string"), F.lit(0))
    initial_state = F.struct(empty_run.alias("last"), empty_run.alias("best"))
    return F.aggregate(values, initial_state, update_state, lambda state: state["best"])


def polynomial_features(columns: Sequence[str], degree: int) -> Column:
    """Return all monomials of ``columns`` up to ``degree``.

    The constant 1 comes first, followed by the terms ordered by degree and then by column order.
    """
    factors = [f"double(`{name}`)" for name in columns]
    products = [
        " * ".join(term_factors)
        for term_degree in range(1, degree + 1)
        for term_factors in combinations_with_replacement(factors, term_degree)
    ]
    return F.expr(f"array({', '.join(['1D', *products])})")
