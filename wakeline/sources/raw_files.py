"""Read raw CSV uploads line by line, tagging each line with its file's name and header.

An upload is either a plain file or a series of chunks under ``upload=<escaped name>/chunk=<number>/``, so that no
single task has to write a huge file. Only the first chunk contains the header. If an upload's name is not a safe
folder name, it is stored under ``upload=~<digest>/`` with the original name in chunk -1.

Headers are detected from the start of each file. Files with an accepted header are then scanned together, with that
header as a literal, so their text is read once, in splits, and reaches the parser without a join or a shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    sha2,
    struct,
    substr,
    unhex,
    url_decode,
    when,
)

from wakeline.errors import InputError
from wakeline.functions.csv_text import has_content, without_carriage_return
from wakeline.partitioning import HOT_KEY_TASK_FRACTION, repartition_by_keys, task_count
from wakeline.schema import ACCEPTED_HEADERS
from wakeline.sources.file_starts import read_first_lines
from wakeline.sources.scratch import broadcast_if_small, materialise
from wakeline.sources.storage import (
    Storage,
    count_input_files,
    list_input_files,
    load_files,
)

LINE_SCHEMA = "file_path string, header string, line_text string"

FEWEST_CHUNK_LINES = 2_000
MOST_CHUNK_LINES = 2_000_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CHUNK_LOCATION = r"\A(.*/upload=[^/]+)/chunk=(-?[0-9]+)/[^/]+\z"
_NAME_CHUNK = -1
# Escaping at most triples the length, which stays within file system limits. "._" marks incomplete copies.
_FOLDER_SAFE_NAME = r"\A(?!.*\._)[A-Za-z0-9_./-]{1,80}\z"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file, or of all files under a folder. See :func:`read_file_lines` for the columns."""
    return read_file_lines(_list_files(spark, path), path)


def list_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` of every upload under ``path``, including empty ones."""
    files, _ = _inspect_files(_list_files(spark, path), path)
    return files.select("file_path").distinct()


def read_file_lines(files: DataFrame, path: str) -> DataFrame:
    """Read each non-blank line as ``line_text``, with its ``file_path`` and that file's ``header`` (first line).

    ``files`` lists the ``location`` of files under ``path``. ``file_path`` starts with the last segment of ``path``,
    e.g. ``raw/upload_00001/trawlers.csv``. Lines are split on LF only, and a file's leading byte-order mark is
    stripped. Only files with a rejected header or an unsafe name need a join to attach their metadata.
    """
    spark = files.sparkSession
    file_metadata, layouts = _inspect_files(files, path)

    def scan_layout(header: str | None, is_chunk: bool) -> DataFrame:
        layout_files = file_metadata.filter(
            col("layout.header").eqNullSafe(header)
            & (col("layout.is_chunk") == is_chunk)
        )
        if header is None:
            lines = _scan_lines(layout_files).join(
                broadcast_if_small(
                    layout_files.select("location", "file_path", "header")
                ),
                "location",
            )
        else:
            file_path = (
                _extract_chunk_name()
                if is_chunk
                else _extract_relative_path(spark, path)
            )
            lines = _scan_lines(layout_files).withColumns(
                {"file_path": file_path, "header": lit(header)}
            )
        return lines.select("file_path", "header", "line_text")

    scans = [scan_layout(*layout) for layout in layouts]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else spark.createDataFrame([], LINE_SCHEMA)
    )


def restore_uploads(
    lines: DataFrame,
    folder: str,
    partition_columns: Sequence[str] = (),
    lines_per_chunk: int | None = None,
) -> None:
    """Write archived lines (``file_path``, ``line_no``, ``line_text``) back out as chunked CSV uploads.

    ``partition_columns`` lists additional columns to partition the output by. The default chunk size is a fraction
    of the average lines per task, so that the largest upload does not become a straggler.
    """
    partition_keys = [*partition_columns, "upload", "chunk"]
    text = col("line_text")
    # Prepend a blank line so that a mid-file byte-order mark never starts a chunk, where it would be stripped on read.
    has_inner_bom = (col("chunk") > 0) & text.startswith(_BYTE_ORDER_MARK)
    file_path = col("file_path")
    is_safe_name = col("file_path").rlike(_FOLDER_SAFE_NAME)
    chunked_lines = _assign_chunks(lines, lines_per_chunk)
    name_rows = chunked_lines.filter(
        ~is_safe_name & (col("line_no") == col("first_no"))
    )
    name_rows = name_rows.withColumns(
        {"chunk": lit(_NAME_CHUNK), "line_text": concat(lit("~"), F.hex(file_path))}
    )
    upload_key = when(is_safe_name, file_path).otherwise(
        concat(lit("~"), sha2(file_path, 256))
    )
    (
        repartition_by_keys(
            chunked_lines.unionByName(name_rows).withColumn("upload", upload_key),
            *partition_keys,
        )
        .sortWithinPartitions(*partition_keys, "line_no")
        .select(
            *partition_keys,
            when(has_inner_bom, concat(lit("\n"), text)).otherwise(text).alias("value"),
        )
        .write.partitionBy(*partition_keys)
        .text(folder)
    )


def _assign_chunks(lines: DataFrame, lines_per_chunk: int | None) -> DataFrame:
    """Add a zero-based ``chunk`` by evenly splitting each file's line number range, which may start at any value."""
    observation = Observation()
    line_ranges = broadcast_if_small(
        lines.groupBy("file_path")
        .agg(
            F.min("line_no").alias("first_no"),
            F.max("line_no").alias("last_no"),
            count("*").alias("lines"),
        )
        .observe(observation, F.sum("lines").alias("lines"))
    )
    target_lines = (
        (observation.get["lines"] or 0)
        / task_count(lines.sparkSession)
        * HOT_KEY_TASK_FRACTION
    )
    num_chunks = ceil(
        col("lines")
        / (
            lines_per_chunk
            or min(max(target_lines, FEWEST_CHUNK_LINES), MOST_CHUNK_LINES)
        )
    )
    relative_position = expr(
        "(double(line_no) - first_no) / (double(last_no) - first_no + 1)"
    )
    return lines.join(line_ranges, "file_path").withColumn(
        "chunk", floor(relative_position * num_chunks)
    )


def _text_reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.format("text")
        .schema("value string")
        .options(lineSep="\n", recursiveFileLookup=True)
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    if not Storage(spark).exists(path):
        raise InputError(f"input not found: {path}")
    text_df = _text_reader(spark).load(path)
    if not count_input_files(text_df):
        raise InputError(f"no files under {path}")
    return list_input_files(text_df)


def _scan_lines(files: DataFrame) -> DataFrame:
    """Read the non-blank lines of the files, each with its file location and split offset."""
    text_df = load_files(
        _text_reader(files.sparkSession),
        files.select(_percent_decode(col("location")).alias("path")),
    )
    return text_df.select(
        expr("_metadata.file_path AS location"),
        expr("_metadata.file_block_start AS split_start"),
        without_carriage_return(col("value")).alias("line_text"),
    ).filter(has_content(col("line_text")))


def _inspect_files(
    files: DataFrame, path: str
) -> tuple[DataFrame, list[tuple[str | None, bool]]]:
    """Return materialised file metadata and the distinct layouts. Files that tasks cannot open fall back to a scan."""

    def materialise_metadata(first_lines: DataFrame) -> tuple[DataFrame, dict]:
        observation = Observation()
        metric_exprs = [
            "collect_set(layout) AS layouts",
            "count_if(NOT was_opened) AS unopened",
        ]
        return (
            materialise(
                _add_file_metadata(first_lines, path).observe(
                    observation, *map(expr, metric_exprs)
                )
            ),
            observation.get,
        )

    file_metadata, metrics = materialise_metadata(read_first_lines(files))
    if metrics["unopened"]:
        file_metadata, metrics = materialise_metadata(
            _with_scanned_first_lines(file_metadata)
        )
    return file_metadata, sorted(map(tuple, metrics["layouts"]), key=repr)


def _add_file_metadata(first_lines: DataFrame, path: str) -> DataFrame:
    """Add each upload's ``file_path`` and ``header``, and the ``layout`` that groups non-empty files for scanning."""
    upload_dir, chunk_str = (
        nullif(regexp_extract("location", _CHUNK_LOCATION, group), lit(""))
        for group in (1, 2)
    )
    chunk = chunk_str.try_cast("bigint")
    first_line = col("first_line")
    upload_window = Window.partitionBy(coalesce(upload_dir, "location"))
    is_name_chunk = chunk.eqNullSafe(_NAME_CHUNK)
    has_lines = first_line.isNotNull() & ~is_name_chunk
    stored_name = F.max(
        when(is_name_chunk, unhex(substr(first_line, lit(2))).cast("string"))
    ).over(upload_window)
    name_from_path = when(chunk.isNotNull(), _extract_chunk_name()).otherwise(
        _extract_relative_path(first_lines.sparkSession, path)
    )
    first_chunk = F.min(when(has_lines, struct(chunk, "location", "first_line"))).over(
        upload_window
    )
    is_direct_scan = (
        first_chunk["first_line"].isin(*ACCEPTED_HEADERS) & stored_name.isNull()
    )
    known_header = when(is_direct_scan, first_chunk["first_line"])
    layout = struct(
        known_header.alias("header"),
        (is_direct_scan & chunk.isNotNull()).alias("is_chunk"),
    )
    return first_lines.select(
        "location",
        "first_line",
        "was_opened",
        coalesce(stored_name, name_from_path).alias("file_path"),
        first_chunk["first_line"].alias("header"),
        when(has_lines, layout).alias("layout"),
    )


def _with_scanned_first_lines(file_metadata: DataFrame) -> DataFrame:
    # One task reads each split sequentially, so increasing IDs give its line order. Aggregating a string would make
    # Spark sort all lines; collecting the offset into a set forces a hash aggregate instead.
    scanned_first_lines = (
        _scan_lines(file_metadata.filter("NOT was_opened"))
        .withColumn("position", monotonically_increasing_id())
        .groupBy("location", "split_start")
        .agg(
            min_by("line_text", "position").alias("line_text"),
            collect_set("split_start").alias("offset"),
        )
        .groupBy("location")
        .agg(expr("min_by(line_text, offset[0]) AS scanned_line"))
    )
    return file_metadata.join(scanned_first_lines, "location", "left").withColumn(
        "first_line", coalesce("first_line", "scanned_line")
    )


def _percent_decode(text: Column) -> Column:
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def _extract_relative_path(spark: SparkSession, path: str) -> Column:
    parent = Storage(spark).qualified(path).rpartition("/")[0]
    return substr(_percent_decode(col("location")), lit(len(parent) + 2))


def _extract_chunk_name() -> Column:
    """Extract the upload name from a chunk's ``location``.

    The name is escaped twice: as a partition value and again in the URI. In most names only slashes are escaped.
    """
    name = expr(
        "replace(substring_index(substring_index(location, '/upload=', -1), '/', 1), '%252F', '/')"
    )
    return when(name.contains("%"), _percent_decode(_percent_decode(name))).otherwise(
        name
    )
