"""Where jobs keep the tables they write.

On a cluster the shared folder is the one the session names as its checkpoint
directory (``spark.checkpoint.dir``), and a session without one is an error.  Only in
local mode does the library create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new private folder only
    when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kabuline-"))
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared directory for one job's tables."""
    base = shared_dir(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def unique_name(prefix: str) -> str:
    """A catalog table name not used by any earlier job of this session."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` (a module object of a package) importable in the
    Python workers of every executor, once per session: the package's
    sources are zipped into the shared folder and added with ``addPyFile``."""
    import io
    import zipfile

    sc = spark.sparkContext
    key = (id(sc), package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    top = package.__name__.split(".")[0]
    while os.path.basename(root) != top:
        root = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    archive = _join(fresh_location(spark, f"pyfiles-{top}"), f"{top}.zip")
    _write_bytes(spark, archive, buf.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through Hadoop's file system, so ``path`` may be on
    any shared store the cluster names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
