"""Tables of numbers by 64-bit key, kept as sorted arrays that workers map into memory.

The arrays lie in shards, each an equal share of the key space, in the folder that all machines share.
Mapping needs that folder to be mounted on every worker; pages are read as lookups touch them, so a
worker's memory doesn't grow with the table.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources.storage import shared_root


#: Files that a lookup keeps mapped. Mapped files need no file handle; Linux allows a process some 65,000 of them.
OPEN_ARRAYS = 40_000


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key, in the order of keys taken as unsigned."""
    return F.floor(F.shiftrightunsigned(key, 32) * shards / float(1 << 32))


def new_folder(spark: SparkSession, name: str) -> str:
    """A new mounted folder under the session's shared folder."""
    root = urlparse(shared_root(spark))
    if root.scheme not in ("", "file"):
        raise ValueError("memory-mapped arrays need spark.checkpoint.dir to be a folder mounted on all workers")
    path = os.path.join(root.path, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def write_shard(folder: str, shard: int, columns: dict[str, np.ndarray]) -> None:
    """Writes one shard, ``key`` among its columns and sorted; a repeated task replaces it whole."""
    for name, values in columns.items():
        part = f"{folder}/{shard}-{name}.{uuid.uuid4().hex}.npy"
        np.save(part, values)
        os.replace(part, f"{folder}/{shard}-{name}.npy")


def _mapped(path: str) -> np.ndarray:
    """The array in a file, read as it is used. The file itself is closed again."""
    found = np.load(path, mmap_mode="r")
    with pa.memory_map(path) as file:
        return np.ndarray(found.shape, found.dtype, file.read_buffer(), found.offset, found.strides)


class MappedArrays:
    """Arrays in the files of ``folder``, mapped when asked for. Only the last used ones stay mapped."""

    def __init__(self, folder: str, most: int | None = None):
        self.of = lru_cache(most or OPEN_ARRAYS)(lambda name: _mapped(f"{folder}/{name}.npy"))


class HashArrays:
    """Looks keys up in the shards of ``folder``, all of which must be there."""

    def __init__(self, folder: str, shards: int, names: tuple[str, ...]):
        self.arrays, self.shards, self.names = MappedArrays(folder), shards, names

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Values of sorted distinct ``keys`` for each name; 0 where a key is missing."""
        out = [np.zeros(len(keys)) for _ in self.names]
        shard = ((keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(shard, np.arange(self.shards + 1))
        for s in np.unique(shard).tolist():
            part = slice(ends[s], ends[s + 1])
            known = self.arrays.of(f"{s}-key")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
                held = known[at] == keys[part]
                for values, name in zip(out, self.names):
                    values[part] = np.where(held, self.arrays.of(f"{s}-{name}")[at], 0)
        return out
