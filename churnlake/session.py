"""Session helpers: the shared work folder and lineage cuts.

Jobs that persist intermediate tables, checkpoints or models put them under a
work folder that every executor can reach. It comes from the session:

* ``spark.churnlake.workspace`` when set;
* otherwise ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder);
* otherwise, only on a ``local`` master, a fresh temporary folder made for this
  process, which is also registered as the checkpoint folder.

On a cluster with neither setting the helpers raise instead of writing to a
machine-local folder.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import tempfile
import threading
from collections.abc import Iterator

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[str, str] = {}


def join_path(root: str, *parts: str) -> str:
    """Join path segments with '/', for local paths and URIs alike."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{str(p).strip('/')}"
    return out


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Root of the shared work folder for this session (see module doc)."""
    conf = spark.conf
    root = conf.get("spark.churnlake.workspace", None)
    if root:
        return root
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.churnlake.workspace) to a folder "
            "shared by all executors"
        )
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="churnlake-")
        return _LOCAL_ROOTS[app]


def has_shared_root(spark: SparkSession) -> bool:
    """Whether the session names a shared work or checkpoint folder."""
    conf = spark.conf
    return bool(conf.get("spark.churnlake.workspace", None) or conf.get("spark.checkpoint.dir", None))


def stable_root(spark: SparkSession) -> str:
    """Root for content-addressed data (such as trained models) that other
    processes may reuse: the shared folder when the session names one, else,
    on a ``local`` master only, one fixed folder under the machine's
    temporary directory."""
    if has_shared_root(spark) or not _is_local(spark):
        return shared_root(spark)
    return os.path.join(tempfile.gettempdir(), "churnlake-local")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register a reliable checkpoint folder when the session has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(join_path(shared_root(spark), "checkpoints"))


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work folder."""
    return join_path(shared_root(spark), "churnlake", *parts)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` ended: a job that breaks off leaves files
    or temporary folders, but not the marker of success."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(join_path(folder, "_SUCCESS"))
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Set a session option for the duration of a block (no-op for None)."""
    if value is None:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def path_key(*values: object) -> str:
    """Short stable key for folder names derived from input locations."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def source_key(folder: str) -> str:
    """Stable key of a source folder, used to keep outputs of inputs apart."""
    return path_key(os.path.abspath(folder) if "://" not in folder else folder)
