"""A keyed result table kept as numbered Parquet folders, for merges without a table format.

Each merge writes the complete new state under ``<path>/version=<n>-<attempt>`` and a
completion marker; readers take the highest completed version. A folder is written once
and never changed or removed, so:

* a crashed merge leaves only an unmarked folder that readers ignore; the retry writes a
  new attempt folder beside it;
* re-running a merge of the same input is harmless (the merge function is idempotent);
* the version numbers double as the record of which batches were merged, so a restarted
  job knows where to resume.

Only the newest versions are needed; older ones may be removed by the owner of the table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every committed version, of several attempts the newest."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            found[int(name[len("version="):].split("-", 1)[0])] = status.getPath().toString()
    return found


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` that carry a completion marker, ascending."""
    return sorted(_committed(spark, path))


def read_current(spark: SparkSession, path: str, schema=None, version: int | None = None) -> DataFrame | None:
    """The newest committed version (or the one asked for), None when the table has none yet."""
    found = _committed(spark, path)
    if not found:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(found[max(found) if version is None else version])


def read_all(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all committed versions together, for tables whose versions each hold their own rows."""
    found = _committed(spark, path)
    return spark.read.parquet(*found.values()) if found else None


def write_version(spark: SparkSession, path: str, version: int, df: DataFrame) -> None:
    """Write ``df`` as version ``version`` in a fresh attempt folder and mark it committed.

    Folder names of later attempts sort after those of earlier ones.
    """
    target = f"{path.rstrip('/')}/version={version:010d}-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, MARKER), True).close()
