"""Where jobs keep the tables they write: under the cluster's shared checkpoint folder.

Jobs that write intermediate or output tables (ingest, incremental merges, streams,
saved models) place them under ``spark.checkpoint.dir``, which a cluster points at
shared storage.  The setting is read from the session; nothing here invents a
machine-local folder.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import tempfile
import time
import uuid

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Tables that materialize() wrote in this process; they are removed when it ends.
_scratch: list[str] = []

COMPLETE = "_COMPLETE"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``, shared storage) and an error
    says so when it is not.  In local mode, where every task runs on this machine, an
    unset folder is replaced by a fresh temporary one for the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagflow-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to; return it."""
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder for ``job`` under the checkpoint root, distinct per input ``keys``.

    Keys (usually the input folder) are hashed so that runs over different inputs never
    share state, while re-runs over the same input find their earlier state again.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tagflow/{job}/{digest}"


def new_run(spark: SparkSession, job: str, *keys: str) -> str:
    """A fresh folder for one run of ``job``, so that earlier results stay readable.

    The run counts once ``finish_run`` has marked it.  Finished runs are kept until someone
    deletes them; their names sort by time.
    """
    return f"{work_dir(spark, job, *keys)}/runs/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run's tables as complete, which makes it the last run."""
    p, fs = _fs(spark, f"{run}/{COMPLETE}")
    fs.create(p).close()


def last_run(spark: SparkSession, job: str, *keys: str) -> str:
    """The folder of the newest finished run of ``job``."""
    runs = f"{work_dir(spark, job, *keys)}/runs"
    for name in sorted(child_names(spark, runs), reverse=True):
        if exists(spark, f"{runs}/{name}/{COMPLETE}"):
            return f"{runs}/{name}"
    raise FileNotFoundError(f"no finished run of {job} under {runs}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_name(spark: SparkSession, path: str) -> str:
    """The absolute path without its scheme and host."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, table_path: str) -> bool:
    """Whether a Spark write to ``table_path`` finished (its ``_SUCCESS`` marker is there)."""
    return exists(spark, f"{table_path}/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def materialize(df):
    """Write a small table that several passes read under the checkpoint folder; read it back.

    For aggregated tables (features, estimates, per-tag summaries) that later steps read
    more than once: they are computed once, in one job, survive executor loss, hold no
    memory, and the lineage behind them is cut.  (``DataFrame.checkpoint`` would compute
    the plan twice: once for its count and again to write the files.)  The table stays
    until this process ends, because frames returned to the caller may still read it.
    """
    return _write_scratch(df)[0]


@contextlib.contextmanager
def held(df):
    """Like ``materialize``, for a ``with`` block: the table is removed at the block's end.

    For tables that no frame outside the block reads, such as those of one batch of a stream.
    """
    table, path = _write_scratch(df)
    try:
        yield table
    finally:
        p, fs = _fs(df.sparkSession, path)
        fs.delete(p, True)
        _scratch.remove(path)


def _write_scratch(df):
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tagflow/materialized/{uuid.uuid4().hex}"
    if not _scratch:
        atexit.register(_remove_scratch)
    _scratch.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def _remove_scratch() -> None:
    with contextlib.suppress(Py4JError, OSError):  # Spark's JVM may have ended before
        jvm = SparkContext._gateway.jvm
        for path in _scratch:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(p, True)
