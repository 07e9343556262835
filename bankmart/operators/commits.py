"""Publishing finished output: a name appears in one step, or not at all.

A writer first writes its data where no reader looks, then publishes a name;
readers use only what published names point to.  A job that dies on the way
leaves the earlier state in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _at(spark, path)
    return files.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    files, target = _at(spark, path)
    files.mkdirs(target)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Visible names in a folder, in order; none if the folder doesn't exist."""
    files, target = _at(spark, folder)
    found = [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []
    return sorted(n for n in found if not n.startswith(("_", ".")))


def publish(spark: SparkSession, folder: str, name: str) -> None:
    """Add a file called ``name`` that holds its own name; repeating this changes nothing."""
    files, target = _at(spark, f"{folder}/{name}")
    if files.exists(target):
        return
    draft = _at(spark, f"{folder}/_{uuid.uuid4().hex}")[1]
    out = files.create(draft, False)
    out.write(name.encode())
    out.close()
    if not files.rename(draft, target) and not files.exists(target):
        raise OSError(f"could not publish {name} in {folder}")


def newest(spark: SparkSession, folder: str) -> str | None:
    """The greatest published name."""
    names = names_in(spark, folder)
    return names[-1] if names else None


def following(name: str | None) -> str:
    """A fresh name that sorts after ``name``."""
    return f"{int(name.split('-')[0]) + 1 if name else 0:012d}-{uuid.uuid4().hex[:12]}"
