"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), body)[0]


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array with a Hillis-Steele scan. Appending one by one is quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )
