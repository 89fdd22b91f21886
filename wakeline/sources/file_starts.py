"""Read the first line of many files in parallel without scanning them in full."""

import io
import sys
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compression formats that Spark can read but Arrow either does not support or frames differently.
_HADOOP_ONLY_SUFFIXES = (".deflate", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")
_COMPRESSION_BY_SUFFIX = {"gz": "gzip", "bz2": "bz2"}
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_first_lines(files_df: DataFrame) -> DataFrame:
    """Return ``first_line`` (the first non-blank line, or null) and ``was_opened`` for each ``location`` URI.

    Files are opened with Arrow because Spark's readers cannot stop after one line. A file on a filesystem that only
    Spark can access does not raise an error: ``was_opened`` is false, and the caller falls back to scanning it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache: dict[str, tuple[FileSystem, str] | None] = {}
        for batch in filter(len, batches):
            lines, opened_flags = zip(
                *(
                    _read_first_line(uri, fs_cache)
                    for uri in batch["location"].to_pylist()
                )
            )
            result_columns = {
                "first_line": pa.array(lines, pa.binary()),
                "was_opened": pa.array(opened_flags),
            }
            yield pa.record_batch({"location": batch["location"], **result_columns})

    df = files_df.select("location").mapInArrow(
        read_partition, "location string, first_line binary, was_opened boolean"
    )
    return df.withColumn("first_line", df.first_line.cast("string"))


def _read_first_line(
    uri: str, fs_cache: dict[str, tuple[FileSystem, str] | None]
) -> tuple[bytes | None, bool]:
    scheme, authority, path, _, _ = urlsplit(uri)
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in fs_cache:
        fs_cache[root_uri] = _get_filesystem(root_uri)
    if not fs_cache[root_uri] or path.endswith(_HADOOP_ONLY_SUFFIXES):
        return None, False
    fs, prefix = fs_cache[root_uri]
    compression = _COMPRESSION_BY_SUFFIX.get(path.rpartition(".")[2])
    try:
        with fs.open_input_stream(
            prefix.rstrip("/") + unquote(path), compression
        ) as stream:
            for line_no, line in enumerate(io.BufferedReader(stream)):
                line = (
                    line.removeprefix(b"" if line_no else _BYTE_ORDER_MARK)
                    .removesuffix(b"\n")
                    .removesuffix(b"\r")
                )
                if line.strip(b" "):
                    return line, True
    except OSError:
        return None, False
    return None, True


def _get_filesystem(root_uri: str) -> tuple[FileSystem, str] | None:
    try:
        return FileSystem.from_uri(root_uri)
    except (OSError, pa.ArrowException):
        return None
