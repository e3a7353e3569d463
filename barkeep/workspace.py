"""Where jobs write their tables, and small file-system helpers.

Written tables (history versions, stages, quarantines, exports, stream
checkpoints) go under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor and any restarted driver sees them.
The setting is read from the session. Only a local-mode session without it
gets a private temporary folder, so that tests and examples run as they are;
a cluster session without it is an error rather than a silent write to one
machine's disk.

File-system calls go through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Temporary folders of local sessions without that setting, by application.
_private_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = _private_roots.setdefault(spark.sparkContext.applicationId, "") or tempfile.mkdtemp(prefix="barkeep-")
        _private_roots[spark.sparkContext.applicationId] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, unique across runs."""
    return f"{shared_root(spark)}/barkeep/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that appears complete or not at all.

    Returns False when the file already exists, which makes the call usable as a
    claim: of two writers only one succeeds. The text is written under another
    name first; the switch is as atomic as the file system's renaming.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    draft = hadoop.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), no_overwrite)
    except Exception:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def remove_own(spark: SparkSession, path: str, made_here: set[str]) -> bool:
    """Delete ``path`` only if this process created it (listed in ``made_here``)."""
    if path not in made_here:
        return False
    fs, p = _fs(spark, path)
    made_here.discard(path)
    return bool(fs.delete(p, True))
