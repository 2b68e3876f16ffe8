"""Where jobs write, and how a published table version becomes visible.

Jobs write under a root their caller names. Report entry points derive that
root from ``spark.checkpoint.dir``, the shared folder the cluster names for
reliable intermediate data, so nothing lands on a machine-local disk.

A published table is a set of version folders. A version is staged next to
them and then renamed into place, so readers only ever see complete versions;
a file-system rename of a folder is a single metadata operation.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import time

from pyspark.sql import SparkSession


# Bumped when a job's output or checkpoint layout changes, so old state is not resumed.
OUTPUT_LAYOUT = "layout5"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder for job outputs")
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A per-job, per-input folder under the work root, stable across reruns."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/marketlens/{OUTPUT_LAYOUT}/{job}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty folder as a sign that something is done."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging data); never call it on caller-owned paths."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether a path lies in a folder that every machine of the cluster can open as a local one."""
    fs, _ = _fs(spark, path)
    return str(fs.getUri().getScheme()) == "file"


def join_files(spark: SparkSession, folder: str, target: str, first_line: str) -> None:
    """Join the part files in a mounted folder into one file that starts with a line of its own.

    Where each part begins follows from the sizes of those before it, so every
    part is copied to its place by its own task, and a repeated task writes the same.
    """

    def copy(part: tuple[str, str, int]) -> None:  # defined here, so that workers need not import this library
        source, target, offset = part
        with open(source, "rb") as rows, open(target, "r+b") as joined:
            joined.seek(offset)
            shutil.copyfileobj(rows, joined, 1 << 20)

    source, whole = (str(_fs(spark, path)[1].toUri().getPath()) for path in (folder, target))
    os.makedirs(os.path.dirname(whole), exist_ok=True)
    with open(whole, "xb") as handle:
        end = handle.write(f"{first_line}\n".encode("utf-8"))
    parts = []
    for name in sorted(os.listdir(source)):
        if name.startswith("part-"):
            parts.append((f"{source}/{name}", whole, end))
            end += os.path.getsize(f"{source}/{name}")
    if parts:
        spark.sparkContext.parallelize(parts, len(parts)).foreach(copy)
    if os.path.getsize(whole) != end:
        raise OSError(f"{target} has {os.path.getsize(whole)} bytes instead of {end}")


def contents_mark(spark: SparkSession, files: list[str]) -> str:
    """A digest of the names, sizes and times of some files, or of what lies directly in some folders."""
    digest = hashlib.sha1()
    for path in files:
        fs, p = _fs(spark, path)
        found = [(str(s.getPath()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)]
        digest.update(repr(sorted(found)).encode("utf-8"))
    return digest.hexdigest()[:12]


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{time.time_ns() // 1000:017d}"


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version under ``table_root``, or None."""
    versions = [name for name in list_children(spark, table_root) if name.startswith("v")]
    return f"{table_root}/{versions[-1]}" if versions else None
