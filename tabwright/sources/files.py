"""Files on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found, system = _path(spark, path)
    return system.exists(found)


def files_in(spark: SparkSession, folder: str, ending: str) -> dict[str, str]:
    """What in ``folder`` has that ending (in any case): names without it, and full paths. A file can be a folder of parts."""
    found, system = _path(spark, folder)
    names = {s.getPath().getName(): s.getPath().toString() for s in system.listStatus(found)}
    return {name[:-len(ending)]: path for name, path in sorted(names.items()) if name.lower().endswith(ending)}
