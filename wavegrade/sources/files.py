"""Utilities for small metadata files on any file system that Spark can access."""

import json
import re
import uuid
from functools import lru_cache
from itertools import accumulate
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

# Matches the optional scheme and authority of a URI.
_ROOT = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?")
# The library only ever deletes these paths and their descendants.
_made_by_this_process: set[str] = set()


@lru_cache(maxsize=64)
def _get_jvm_class(jvm: JVMView, class_name: str) -> JavaClass:
    return getattr(jvm, class_name)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return _get_jvm_class(spark._jvm, class_name)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, root: str) -> JavaObject:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(f"{root}/")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    return _get_file_system(spark, _ROOT.match(location)[0]), _get_java_class(
        spark, "org.apache.hadoop.fs.Path"
    )(location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_paths_at_depth(
    spark: SparkSession, directory: str, depth: int = 1
) -> list[str]:
    """List the relative paths exactly ``depth`` levels below ``directory``, or return ``[]`` if it does not exist."""
    fs, paths = resolve_hadoop_path(spark, directory)
    if not fs.exists(paths):
        return []
    root = fs.makeQualified(paths).toString()
    for _ in range(depth):
        paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(paths)
        )
    # Join the paths in the JVM so that a long listing transfers in a single Py4J call.
    qualified_paths = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )
    relative_paths = (path.removeprefix(f"{root}/") for path in qualified_paths if path)
    return sorted(
        relative_path
        for relative_path in relative_paths
        if relative_path.count("/") == depth - 1
    )


def get_modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Return the modification time of each file in ``directory``, in epoch seconds by the file system's clock."""
    fs, path = resolve_hadoop_path(spark, directory)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(path)
    }


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, as required by the catalog."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def generate_unique_name(directory: str, prefix: str) -> str:
    """Generate a unique name for the caller to create in ``directory``, and mark its path as owned by this process."""
    name = f"{prefix}{uuid.uuid4().hex[:16]}"
    _made_by_this_process.add(f"{directory}/{name}")
    return name


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, overwriting any existing file."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.create(path, True).close()


def write_note(spark: SparkSession, location: str, content: Any) -> None:
    """Atomically write ``content`` to a new JSON file, never overwriting an existing one."""
    fs, path = resolve_hadoop_path(spark, location)
    temp_path = path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content), "utf-8"))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)
    _made_by_this_process.add(location)


def read_note(spark: SparkSession, location: str) -> Any:
    """Read a JSON file written by ``write_note``, or return ``None`` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(
            bytes(
                _get_java_class(spark, "org.apache.commons.io.IOUtils").toByteArray(
                    stream
                )
            )
        )
    finally:
        stream.close()


def remove_if_owned(spark: SparkSession, location: str) -> bool:
    """Delete a file or directory only if this process created it, and return whether it was deleted."""
    segments = location.split("/")
    if ".." in segments or _made_by_this_process.isdisjoint(
        accumulate(segments, "{}/{}".format)
    ):
        return False
    fs, path = resolve_hadoop_path(spark, location)
    fs.delete(path, True)
    _made_by_this_process.discard(location)
    return True
