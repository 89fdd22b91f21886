"""Listing, renaming and small-file I/O on any file system accessible to the Spark session."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with slashes, leaving a URI scheme intact."""
    return "/".join([folder.rstrip("/"), *parts])


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``location`` of every input file, including empty ones. The file list stays in the JVM."""
    spark = df.sparkSession
    locations = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    locations_df = DataFrame(
        spark._jsparkSession.createDataset(locations, _string_encoder(spark)).toDF(),
        spark,
    )
    return locations_df.selectExpr(
        "regexp_replace(value, '^([^/]*:)///', '$1/') AS location"
    )


def load_files(reader: DataFrameReader, paths: DataFrame) -> DataFrame:
    """Load the files listed in the ``path`` column with ``reader``. The file list stays in the JVM."""
    spark = paths.sparkSession
    escaped_paths = paths.selectExpr(r"regexp_replace(path, r'[*?\[\]{}\\]', r'\\$0')")
    return DataFrame(
        reader._jreader.load(
            getattr(escaped_paths._jdf, "as")(_string_encoder(spark)).collect()
        ),
        spark,
    )


def _string_encoder(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()


class Storage:
    """Wrapper for Hadoop FileSystem operations that DataFrame readers and writers do not expose."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and without a trailing slash."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_application_folder(self, folder: str) -> None:
        """Create a folder that is deleted when the application exits. It must not already exist."""
        fs, hadoop_path = self._make_new_folder(folder)
        fs.deleteOnExit(hadoop_path)

    @contextmanager
    def temporary_folder(self, folder: str) -> Iterator[str]:
        """Create a folder that is deleted when the block exits. It must not already exist."""
        fs, hadoop_path = self._make_new_folder(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file, such as a manifest, as UTF-8 text."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def create_json(self, path: str, content: Any) -> None:
        """Write a small JSON file. It must not already exist."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode("utf-8"))
        finally:
            stream.close()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _make_new_folder(self, folder: str) -> tuple[Any, Any]:
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        fs.mkdirs(hadoop_path)
        return fs, hadoop_path
