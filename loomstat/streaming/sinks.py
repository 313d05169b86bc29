"""Exactly-once sinks for micro-batch streams without a transactional table format.

``KeyedUpdates`` keeps a keyed result table as an append-only log of per-batch updates:
micro-batch ``n`` writes the rows whose value changed into ``<path>/batch_id=<n>``,
overwriting that folder. Spark replays a batch under the same id after a failure, so the
replay replaces its own partial output and nothing is counted twice. Reading the table
takes, per key, the row of the highest batch id.

``KeyedUpdates.compact`` folds every batch up to the last one the query's checkpoint has
committed into ``<path>/snapshot=<n>`` (marked complete when written); reads then use the
newest complete snapshot plus the batch folders after it, so a long-running stream does
not make every read scan its whole history. Compaction only adds files; removing folders
older than a snapshot is left to the table's owner.

``BatchFolders`` is the stateless variant for appended rows (typed readings, quarantine):
batch ``n`` owns ``<path>/batch_id=<n>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_MARKER = "_COMPLETE"


ROWS_PER_FILE = 1_000_000


def write_batch(df: DataFrame, path: str, batch_id: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one micro-batch's rows as the batch's own folder (replays overwrite it).

    The batch is persisted and counted so the number of files follows its size (about
    ``rows_per_file`` rows each) instead of the shuffle partition count, which would leave
    thousands of tiny files per batch on a large cluster; persisting also keeps the
    stateful plan from running twice.
    """
    df = df.persist()
    try:
        files = max(1, -(-df.count() // rows_per_file))
        df.repartition(files).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    finally:
        df.unpersist()


class KeyedUpdates:
    """foreachBatch target for an aggregation in update mode, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)

    def _listing(self, spark: SparkSession) -> tuple[list[int], dict[int, str]]:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        batches, snapshots = [], {}
        if fs.exists(root):
            for status in fs.listStatus(root):
                name = status.getPath().getName()
                if name.startswith("batch_id="):
                    batches.append(int(name.split("=", 1)[1]))
                elif name.startswith("snapshot=") and fs.exists(
                        jvm.org.apache.hadoop.fs.Path(status.getPath(), SNAPSHOT_MARKER)):
                    snapshots[int(name.split("=", 1)[1])] = status.getPath().toString()
        return sorted(batches), snapshots

    def _latest(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def _state(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        batches, snapshots = self._listing(spark)
        base = max((n for n in snapshots if upto is None or n <= upto), default=None)
        parts = [] if base is None else [spark.read.parquet(snapshots[base]).withColumn("batch_id", F.lit(base))]
        newer = [b for b in batches if (base is None or b > base) and (upto is None or b <= upto)]
        if newer:
            paths = [f"{self.path.rstrip('/')}/batch_id={b}" for b in newer]
            log = spark.read.option("basePath", self.path).parquet(*paths)
            parts.append(log.withColumn("batch_id", F.col("batch_id").cast("int")))
        if not parts:
            raise ValueError(f"no output under {self.path} yet")
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return self._latest(union)

    def read(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        """Current value of every key: its row from the latest batch that updated it.

        Given the query's ``checkpoint``, only batches the query has committed are read, so
        a batch still being written by a running stream is not seen half-done.
        """
        return self._state(spark, upto=last_committed_batch(spark, checkpoint) if checkpoint else None)

    def compact(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Fold all batches committed in ``checkpoint`` into a snapshot; returns its batch id."""
        last = last_committed_batch(spark, checkpoint)
        if last is None:
            return None
        target = f"{self.path.rstrip('/')}/snapshot={last}"
        self._state(spark, upto=last).write.mode("overwrite").parquet(target)
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(target, SNAPSHOT_MARKER)
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
        return last


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The highest micro-batch id recorded as committed in a query's checkpoint."""
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(checkpoint, "commits")
    fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(commits):
        return None
    ids = [int(s.getPath().getName()) for s in fs.listStatus(commits) if s.getPath().getName().isdigit()]
    return max(ids) if ids else None


class BatchFolders:
    """foreachBatch target appending each micro-batch's rows under its batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(self.path)
        return df.drop("batch_id") if "batch_id" in df.columns else df
