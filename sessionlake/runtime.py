"""Session-level plumbing: the shared work folder and file-system moves.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage, never a machine-local temp path).
File moves use the Hadoop FileSystem of the target path, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import logging
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("sessionlake")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError("spark.checkpoint.dir is not set: point it at shared storage before running jobs")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sessionlake/{label}-{uuid.uuid4().hex[:12]}"


_scopes = threading.local()


@contextmanager
def scratch(spark: SparkSession):
    """Delete, on exit, the stages :func:`cut_lineage` wrote inside this block.

    Jobs wrap their work in it so intermediate tables do not pile up under
    the checkpoint folder; only folders created in this block are removed.
    Frames read from those stages must not be used after the block.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append([])
    try:
        yield
    finally:
        made = stack.pop()
        files = None
        for path in made:
            try:
                files = files or Files(spark, path)
                files.delete(path)
            except Exception as exc:
                log.warning("could not remove stage %s: %s", path, exc)


def cut_lineage(df: DataFrame, label: str = "stage", keep: bool = False, outer: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet under the shared checkpoint folder and return the reread frame.

    Used where a plan would otherwise be recomputed several times or where
    values derived from partitioning must stay fixed.  One write job, and the
    reread is columnar, so later steps only read the columns they use.
    Inside a :func:`scratch` block the stage is removed when the block ends,
    unless ``keep`` is set because the caller reads it later; with ``outer``
    it is removed when the enclosing block ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    stack = getattr(_scopes, "stack", None)
    if outer:
        stack = stack[:-1] if stack else stack
    if stack and not keep:
        stack[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


class Files:
    """Thin handle on the Hadoop FileSystem behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> None:
        parent = self._p(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def rename_new(self, src: str, dst: str) -> bool:
        """Rename unless ``dst`` exists; whether it was done."""
        return not self.exists(dst) and bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isFile()]

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
