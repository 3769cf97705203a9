"""Session set-up and the shared work folder.

Every job that writes (next table states, quarantines, checkpoints, stream sinks) writes below
one shared folder.  On a cluster that folder is ``spark.checkpoint.dir``, which must name
storage every executor can reach.  Only a local-mode session without that setting gets a fresh
folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library wants.  Session time zone is pinned to UTC so that
#: ``timestamp`` instants and ``timestamp_ntz`` wall-clock values never shift.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tablewright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: sc.getConf().get("spark.checkpoint.dir", None)):
        value = getter()
        if value:
            return value
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode."""
    found = _configured_checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tablewright-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's outputs, derived from the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    key = "tablewright.workRoot"
    root = spark.conf.get(key, None)
    if not root:
        root = f"{base}/tablewright-work-{uuid.uuid4().hex[:12]}"
        spark.conf.set(key, root)
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A folder below the work root that no earlier call has used."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths compare equal."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
