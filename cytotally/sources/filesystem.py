"""File utilities for any Hadoop-compatible file system available to Spark."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def default_temporary_folder(spark: SparkSession) -> str:
    """Return Hadoop's temporary folder on the session's default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def create_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on exit, and return a callback to delete it early. Fails if the path exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return lambda: file_system.delete(hadoop_path, True)
