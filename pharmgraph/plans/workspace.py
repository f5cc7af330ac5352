"""Where jobs put the files they write: under the cluster's shared checkpoint folder.

The folder is taken from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory), never from a machine-local default, so
every executor and a restarted job see the same files.

Below it, each Spark application and each input folder get their own
subfolder (``pharmgraph/<application id>/<input tag>``): two applications,
or one application reading two input folders, never write over each
other's staging tables, exports or graph.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session; fails when none is configured."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def input_tag(data_dir: str) -> str:
    """A short, stable folder name for an input folder: its base name and a path hash."""
    clean = data_dir.rstrip("/")
    digest = hashlib.md5(clean.encode("utf-8")).hexdigest()[:10]
    return f"{posixpath.basename(clean) or 'root'}-{digest}"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished Spark write lies at ``path``."""
    marker, files = _hadoop_path(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself."""
    folder, files = _hadoop_path(spark, path)
    files.delete(folder, True)


def files_state(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, lengths and modification times of the files at ``paths``.

    Any file that is added, removed, rewritten or replaced in place changes it.
    """
    digest = hashlib.md5()
    for path in paths:
        folder, files = _hadoop_path(spark, path)
        found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(folder)]
        digest.update(repr(sorted(found)).encode("utf-8"))
    return digest.hexdigest()


def stored_once(
    spark: SparkSession, data_dir: str, name: str, inputs: Iterable[str], make: Callable[[], DataFrame]
) -> DataFrame:
    """The table that ``make`` gives, written on first use and read back afterwards.

    The folder's name has the state of the input tables' files, so a changed
    input gives a new table and no result of an older one is ever read.
    """
    state = files_state(spark, [f"{data_dir}/{table}.parquet" for table in inputs])
    path = work_path(spark, data_dir, "staging", f"{name}-{state[:16]}")
    if not is_written(spark, path):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below ``<shared folder>/pharmgraph/<application id>/<input tag>``."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_dir(spark), "pharmgraph", app, input_tag(data_dir), *parts])
