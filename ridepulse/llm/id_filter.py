"""A filter of fixed size that tells which rows can have a partner in a join.

Joining whole texts with a few ids would otherwise shuffle every text. The filter takes 2 MB however
many ids there are. With more than some ten million ids it lets most rows through, which costs time
and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS, _BITMAP_BITS = 1 << 24, 1 << 15


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(3)), F.lit(_BITS))


def may_be_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for all values in the one column of ``ids`` and for few others; false for null."""
    place = _place(F.col(ids.columns[0]))
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    held = np.zeros((_BITS // _BITMAP_BITS + 2, _BITMAP_BITS // 8), np.uint8)
    parts = maps.where("part is not null").collect()
    for row in parts:
        held[row.part] = np.frombuffer(row.bits, np.uint8)

    @F.pandas_udf("boolean")
    def among(part: pd.Series, bit: pd.Series) -> pd.Series:
        byte = held[part.to_numpy(), bit.to_numpy() >> 3]
        return pd.Series((byte >> (bit.to_numpy() & 7) & 1).astype(bool))

    return lambda key: key.isNotNull() & among(F.bitmap_bucket_number(_place(key)), F.bitmap_bit_position(_place(key)))


def rows_not_among(table: DataFrame, ids: DataFrame, few: int = 1_000_000) -> DataFrame:
    """The rows of ``table`` whose key is not in the one column of the stored table ``ids``, which has the key's name.

    Of wide rows, only those that the filter takes for listed ones are shuffled, and only if ids are many.
    """
    key = ids.columns[0]
    if ids.count() <= few:
        return table.join(F.broadcast(ids), key, "left_anti")
    listed = F.coalesce(may_be_among(ids)(F.col(key)), F.lit(False))
    return table.where(~listed).union(table.where(listed).join(ids, key, "left_anti").select(table.columns))
