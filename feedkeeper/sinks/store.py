"""Where loads keep their tables: a shared folder, versioned per batch.

Parquet has no MERGE, so a load writes the whole new roster as a snapshot
folder ``snapshot=<batch_id>`` and the next batch reads the latest snapshot
older than itself. A replayed batch therefore reads the same input snapshot
and overwrites its own outputs, which makes replays idempotent even for rows
that are always inserted. Side outputs (dead letters, outcome counts, tagged
messages) live in ``<name>/batch_id=<id>`` folders and are overwritten the
same way.

All folders are under a root that every executor can reach: by default the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; refuse to guess one."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder path for one run of a job, under the shared root."""
    return f"{(root or shared_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps don't compute it again.

    The table lies under the shared root, so it outlives the executors that wrote it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder was fully written (its commit marker exists)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file from any storage that Spark reaches."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or overwrite) a small text file on any storage that Spark reaches."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class SnapshotTable:
    """A table kept as one complete Parquet snapshot per batch id."""

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.initial = initial
        self.written: list[int] = []

    def snapshot_path(self, batch_id: int) -> str:
        return f"{self.path}/{SNAPSHOT_PREFIX}{batch_id}"

    def completed(self) -> list[int]:
        ids = []
        for name in list_children(self.spark, self.path):
            if name.startswith(SNAPSHOT_PREFIX):
                bid = int(name[len(SNAPSHOT_PREFIX):])
                if is_complete(self.spark, self.snapshot_path(bid)):
                    ids.append(bid)
        return sorted(ids)

    def before(self, batch_id: int) -> DataFrame:
        """The table as left by the latest completed batch older than ``batch_id``.

        Batch ids follow each other, so the previous id is tried first; the
        folder is listed only when it is missing.
        """
        if batch_id > 0 and is_complete(self.spark, self.snapshot_path(batch_id - 1)):
            return self.spark.read.parquet(self.snapshot_path(batch_id - 1))
        older = [b for b in self.completed() if b < batch_id]
        if older:
            return self.spark.read.parquet(self.snapshot_path(older[-1]))
        if self.initial is None:
            raise RuntimeError(f"no snapshot before batch {batch_id} in {self.path}")
        return self.initial

    def latest(self) -> DataFrame:
        done = self.completed()
        if not done:
            if self.initial is None:
                raise RuntimeError(f"no snapshot in {self.path}")
            return self.initial
        return self.spark.read.parquet(self.snapshot_path(done[-1]))

    def write(self, batch_id: int, df: DataFrame) -> str:
        out = self.snapshot_path(batch_id)
        df.write.mode("overwrite").parquet(out)
        if batch_id not in self.written:
            self.written.append(batch_id)
        return out

    def prune(self, keep: int = 2) -> list[str]:
        """Remove snapshots this object wrote, all but the newest ``keep``.

        Only folders written by this object in this run are removed, never the
        initial table or snapshots of other runs. Keeping two means a replay of
        the newest batch still finds the snapshot it started from.
        """
        removed = []
        if keep < 1:
            raise ValueError("keep at least one snapshot")
        for bid in sorted(self.written)[:-keep]:
            fs, p = _fs(self.spark, self.snapshot_path(bid))
            if fs.exists(p):
                fs.delete(p, True)
            removed.append(self.snapshot_path(bid))
            self.written.remove(bid)
        return removed


def batch_output_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def write_batch_output(df: DataFrame, root: str, name: str, batch_id: int) -> str:
    """Write (or, on a replay, overwrite) one batch's side output."""
    out = batch_output_path(root, name, batch_id)
    df.write.mode("overwrite").parquet(out)
    return out
