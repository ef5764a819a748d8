"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark supports."""

from urllib.parse import quote

from pyspark.sql import SparkSession

from offerloom.errors import InputError

SUCCESS_MARKER = "_SUCCESS"


def child_path(directory: str, name: str) -> str:
    """Return the path of a direct child of a directory, percent-encoding unsafe characters in its name."""
    encoded_name = quote(name, safe="=")
    if not encoded_name.strip("."):
        encoded_name = encoded_name.replace(".", "%2E") or "%00"
    return f"{directory.rstrip('/')}/{encoded_name}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child_path(directory, SUCCESS_MARKER))


def entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def resolve_write_mode(spark: SparkSession, directory: str, suffix: str) -> str:
    """Return the save mode for a table, refusing to overwrite anything but a table of the same format."""
    if not exists(spark, directory):
        return "errorifexists"
    if unexpected_entries := [
        name
        for name in entries(spark, directory)
        if not (name.startswith("part-") and name.endswith(suffix))
    ]:
        raise InputError(
            f"not replacing {directory} with a {suffix} table: it holds {unexpected_entries[0]}"
        )
    return "overwrite"


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_last_bytes(spark: SparkSession, path: str, count: int) -> bytes | None:
    """Return the last ``count`` bytes of a file, or None if the path is a directory."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        return None
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(0, status.getLen() - count))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
