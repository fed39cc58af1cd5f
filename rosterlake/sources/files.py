"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string (size and modification time) for detecting a replaced file."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def is_empty_parquet(spark: SparkSession, uri: str) -> bool:
    """Return whether the file has a readable Parquet footer that reports zero rows."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    try:
        footer = parquet.ParquetFileReader.readFooter(
            spark._jsc.hadoopConfiguration(), hadoop_path
        )
    except (Py4JJavaError, PySparkException):
        return False
    return not any(block.getRowCount() for block in footer.getBlocks())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> set[str]:
    """Return the names of a directory's entries, or an empty set if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {child.getPath().getName() for child in children}


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of subdirectories of ``parent`` that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve(spark, f"{parent.translate(_GLOB_ESCAPES)}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new directory that is deleted when the Spark application exits.

    Returns a cleanup callback that deletes it earlier.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
