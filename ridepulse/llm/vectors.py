"""Vectors as whole numbers, and sums over all of a table's batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps that a component of 1 is cut into.
STEPS = 1024
#: Components of this size and beyond are taken as broken: sums of their squares would leave 64 bits.
BOUND = 1 << 16


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them numbers between -``BOUND`` and ``BOUND``."""
    within = F.forall(vector, lambda x: F.coalesce(F.abs(x) < BOUND, F.lit(False)))  # NaN counts as the largest
    return F.coalesce((F.size(vector) == size) & within, F.lit(False))


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A row for each vector, with its components rounded down to steps."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.floor(flat.flatten().to_numpy().astype(np.float64) * STEPS).astype(np.int64).reshape(-1, size)


def totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], exact: bool = True) -> list:
    """Adds up, place by place, the arrays that ``measure`` gives for the batches of ``rows``; empty without rows.

    A task adds its own batches first, so one array of each task is shuffled. Whole numbers stay exact up to
    38 digits; with ``exact`` off, values are doubles.
    """
    arrow_type, sql_type = (pa.decimal128(38, 0), "decimal(38,0)") if exact else (pa.float64(), "double")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(batch).astype(object if exact else np.float64)
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": pa.array(total.tolist(), arrow_type)})

    summed = rows.mapInArrow(add, f"place long, value {sql_type}").groupBy("place").agg(F.sum("value").alias("value"))
    kind = int if exact else float
    return [kind(r.value) for r in sorted(summed.collect(), key=lambda r: r.place)]
