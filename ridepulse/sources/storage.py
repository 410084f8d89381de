"""Publishing tables and files without ever exposing a half-written result.

Each write goes to a new version folder ``<root>/<name>/run=<run id>``; only after
the write commits is a one-row marker added under ``<root>/_published/<name>``.
Readers take the newest marked version, so a stop part way through a refresh leaves
the previous version in place and a rerun simply publishes a new one. Nothing is
deleted: old versions stay until an operator's retention job removes them.

Tables that grow by merges are kept in parts, such as months. A version of such a table
is a manifest that names the folder of every part; a merge writes the parts it changes and
a new manifest, and all other parts stay as they are.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
MARKERS = "_published"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set to a temporary folder only for a
    local session that has none."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before publishing tables")
    root = tempfile.mkdtemp(prefix="ridepulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """Unique id of one publishing run; ids sort by the nanosecond they were made at."""
    seconds, fraction = divmod(time.time_ns(), 10**9)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"{fraction:09d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, name: str, run_id: str) -> str:
    return f"{root}/{name}/run={run_id}"


def _mark(spark: SparkSession, root: str, name: str, run_id: str, fmt: str, row_count: int) -> None:
    marker = spark.createDataFrame(
        [(name, run_id, fmt, row_count)], "table_name string, run_id string, format string, row_count bigint"
    )
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{MARKERS}/{name}/run={run_id}")


def publish_parquet(
    df: DataFrame, root: str, name: str, run_id: str, partition_by: list[str] | None = None
) -> int:
    """Writes ``df`` as a new Parquet version of table ``name`` and marks it published.

    Returns the number of rows written (read back from the committed files).
    """
    spark = df.sparkSession
    path = version_path(root, name, run_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    count = spark.read.parquet(path).count()
    _mark(spark, root, name, run_id, "parquet", count)
    return count


def publish_csv(df: DataFrame, root: str, name: str, run_id: str) -> int:
    """Writes ``df`` as a new CSV version (header row, ``NA`` for null) and marks it published."""
    spark = df.sparkSession
    path = version_path(root, name, run_id)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    count = spark.read.option("header", True).option("multiLine", True).csv(path).count()
    _mark(spark, root, name, run_id, "csv", count)
    return count


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder for intermediate tables and returns the table read back."""
    path = f"{shared_root(df.sparkSession)}/intermediate/{name}-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the newest published version of ``name``."""
    markers = spark.read.parquet(f"{root}/{MARKERS}/{name}")
    run_id = markers.agg(F.max("run_id")).first()[0]
    if run_id is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return version_path(root, name, run_id)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published Parquet version of table ``name``."""
    return spark.read.parquet(latest_version(spark, root, name))


_PART = "_part"
_MANIFEST = "part string, path string, run_id string, schema string"


def _manifest(spark: SparkSession, root: str, name: str) -> tuple[StructType, dict[str, str]]:
    """Schema and part folders of the newest version; ``part`` is null in the row that is there for the schema."""
    rows = spark.read.schema(_MANIFEST).parquet(f"{root}/{MARKERS}/{name}")
    newest = rows.agg(F.max("run_id").alias("run_id"))
    found = rows.join(F.broadcast(newest), "run_id").collect()  # a row for each part
    if not found:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return StructType.fromJson(json.loads(found[0].schema)), {r.part: r.path for r in found if r.part is not None}


def publish_parts(df: DataFrame, root: str, name: str, part_by: str, replaced: list | None = None) -> dict[str, str]:
    """Publishes ``df`` as the parts ``replaced`` of table ``name``, or as the whole table; returns all part folders.

    Parts are the values of ``part_by``, of which there must be few. Other parts stay in their files. All
    changes become visible together, with the manifest; a part without rows is left out of it.
    """
    spark = df.sparkSession
    run_id = new_run_id()
    text = lambda value: "none" if value is None else str(value)
    kept = {}
    if replaced is not None:
        _, parts = _manifest(spark, root, name)
        kept = {part: path for part, path in parts.items() if part not in {text(v) for v in replaced}}
    path = version_path(root, name, run_id)
    df.withColumn(_PART, F.coalesce(F.col(part_by).cast("string"), F.lit("none"))).write.partitionBy(_PART).parquet(path)
    written = spark.read.schema(StructType([*df.schema]).add(_PART, "string")).parquet(path).select(_PART).distinct().collect()
    parts = kept | {r[0]: f"{path}/{_PART}={r[0]}" for r in written}
    rows = [(part, folder, run_id, df.schema.json()) for part, folder in [(None, None), *parts.items()]]
    # One file, so that the manifest appears whole.
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.parquet(f"{root}/{MARKERS}/{name}/run={run_id}")
    return parts


def read_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest version of a table kept in parts."""
    schema, parts = _manifest(spark, root, name)
    return spark.read.schema(schema).parquet(*parts.values()) if parts else spark.createDataFrame([], schema)
