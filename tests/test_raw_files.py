"""Tests for reading raw upload files from disk. All input lines, including the corrupt ones, are synthetic."""

import gzip
import random
import zlib

import pytest

from tests.odd_tables import VALID_CSV_LINE
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    run_sql,
    settings,
    write_parquet,
    write_text,
)
from wakeline.errors import InputError
from wakeline.operators import parsing
from wakeline.operators.parsing import (
    audit_files,
    validate_lines,
    good_reports,
    rejected_lines,
)
from wakeline.plans.etl import load_reports, run_vessel_day_etl
from wakeline.queries import streams, uploads, uploads_sql
from wakeline.sources import tables
from wakeline.sources.raw_files import list_raw_files, read_raw_lines, restore_uploads


def test_reads_plain_compressed_and_empty_files_in_nested_folders(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    write_text(
        raw_dir / "north sea+%20" / "trawlers.csv",
        f"{CSV_HEADER},source",
        f"{VALID_CSV_LINE},panel",
    )
    write_text(raw_dir / "empty.csv")
    (raw_dir / "trollers.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{VALID_CSV_LINE}".encode())
    )

    audit_df = audit_files(
        validate_lines(read_raw_lines(spark, str(raw_dir))),
        list_raw_files(spark, str(raw_dir)),
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("raw/empty.csv", "empty", False, 0, 0, 0),
        ("raw/north sea+%20/trawlers.csv", "accepted", True, 1, 1, 1),
        ("raw/trollers.csv.gz", "accepted", False, 1, 1, 1),
    ]
    sources = load_reports(spark, str(raw_dir)).select("gear", "source").collect()
    assert dict(sources) == {"trawlers": "panel", "trollers": None}


def test_header_applies_to_all_splits_of_large_file(spark, tmp_path):
    write_text(
        tmp_path / "large.csv",
        *[" " * 50] * 100,
        CSV_HEADER,
        *[VALID_CSV_LINE, CSV_HEADER] * 200,
    )
    write_text(tmp_path / "headless.csv", VALID_CSV_LINE, *[CSV_HEADER] * 200)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        validated_df = validate_lines(read_raw_lines(spark, str(tmp_path)))
        assert validated_df.rdd.getNumPartitions() > 8
        assert good_reports(validated_df).count() == 200
        reason_counts = rejected_lines(validated_df).groupBy("reason").count().collect()
    assert dict(reason_counts) == {"repeated_header": 200, "file_rejected": 201}


def test_no_lines_lost_when_splits_change_between_header_detection_and_parsing(
    spark, tmp_path
):
    # Split size depends on the available cores, so losing an executor between the two steps has the same effect.
    write_text(tmp_path / "large.csv", CSV_HEADER, *[VALID_CSV_LINE, CSV_HEADER] * 200)
    validated_df = validate_lines(read_raw_lines(spark, str(tmp_path)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1700"}):
        assert (
            good_reports(validated_df).count(),
            rejected_lines(validated_df).count(),
        ) == (200, 200)


@pytest.mark.parametrize(
    "line_no", ["line_no", "1000000 * line_no * line_no - 5000000"]
)
def test_chunk_boundaries_and_line_number_gaps_do_not_affect_validation(
    spark, odd_tables, tmp_path, line_no
):
    lines_df = tables.read_upload_lines(spark, odd_tables).selectExpr(
        "file_path", f"{line_no} AS line_no", "line_text"
    )
    restore_uploads(lines_df, str(tmp_path / "raw"), lines_per_chunk=1)
    validated_df = validate_lines(read_raw_lines(spark, str(tmp_path / "raw")))
    assert_same_rows(
        rejected_lines(validated_df),
        run_sql(uploads_sql.QUARANTINE_BAD_LINES, odd_tables),
    )


def test_missing_or_empty_folder_raises(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        read_raw_lines(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="no files"):
        read_raw_lines(spark, str(tmp_path))


def test_glob_characters_in_file_names_are_treated_literally(spark, tmp_path):
    names = ["a*.csv", "ab.csv", "[x]{y,z}?.csv", "back\\slash #1 é.csv"]
    for name in names:
        write_text(tmp_path / "raw" / name, CSV_HEADER, VALID_CSV_LINE)
    loaded_rows = good_reports(
        validate_lines(read_raw_lines(spark, str(tmp_path / "raw")))
    ).collect()
    assert sorted(row.file_path for row in loaded_rows) == sorted(
        f"raw/{name}" for name in names
    )


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so a full read would fail.
    compressed = gzip.compress(
        f"\ufeff\r\n{CSV_HEADER}\r\n{random.Random(0).randbytes(2**20).hex()}".encode()
    )
    (tmp_path / "cut.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert read_raw_lines(spark, str(tmp_path)).select("header").first() == (
        CSV_HEADER,
    )


def test_header_detection_falls_back_to_scan_for_spark_only_codecs(spark, tmp_path):
    (tmp_path / "trawlers.csv.deflate").write_bytes(
        zlib.compress(f" \n{CSV_HEADER}\n{VALID_CSV_LINE}".encode())
    )
    (tmp_path / "blank.csv.deflate").write_bytes(zlib.compress(b" \n"))
    write_text(tmp_path / "trollers.csv", CSV_HEADER, VALID_CSV_LINE)
    assert sorted(row.gear for row in load_reports(spark, str(tmp_path)).collect()) == [
        "trawlers",
        "trollers",
    ]


def test_archived_paths_round_trip_with_all_rows(spark, tmp_path):
    paths = [
        "",
        " ",
        "raw/a.csv._COPYING_",
        "raw/" + "long/" * 1000 + "a.csv",
        "_a",
        "~é\n%2F*",
    ]
    paths += ["__HIVE_DEFAULT_PARTITION__"]
    numbered_lines = enumerate([CSV_HEADER, VALID_CSV_LINE, VALID_CSV_LINE], start=1)
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
        for path in paths
    ]
    write_parquet(
        tmp_path / "ais_csv_lines.parquet",
        [*lines, {"file_path": "?", "line_no": 1, "line_text": ""}],
    )
    batch_counts_df = (
        uploads.read_position_files(spark, str(tmp_path)).groupBy("file_path").count()
    )
    stream_counts_df = streams.stream_raw_files(spark, str(tmp_path)).select(
        "file_path", "loaded_rows"
    )
    assert (
        dict(batch_counts_df.collect())
        == dict(stream_counts_df.collect())
        == dict.fromkeys(paths, 2)
    )
    audit_df = uploads.raw_file_audit(spark, str(tmp_path)).select(
        "file_path", "status"
    )
    assert dict(audit_df.collect()) == dict.fromkeys(paths, "accepted") | {"?": "empty"}


def test_all_duplicates_of_invalid_line_are_quarantined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parsing, "REPEATS_PER_LOT", 4)
    write_text(
        tmp_path / "raw" / "a.csv", *[CSV_HEADER] * 9, VALID_CSV_LINE, *["junk"] * 10
    )
    assert (
        run_vessel_day_etl(spark, str(tmp_path / "raw"), str(tmp_path / "out")).left_out
        == 18
    )


def test_failed_run_leaves_quarantine_unchanged(spark, tmp_path):
    write_text(tmp_path / "first" / "a.csv", CSV_HEADER, VALID_CSV_LINE, "earlier junk")
    write_text(tmp_path / "second" / "a.csv", CSV_HEADER, "later junk")
    run_vessel_day_etl(spark, str(tmp_path / "first"), str(tmp_path / "out"))
    with pytest.raises(InputError, match="no vessel-days"):
        run_vessel_day_etl(spark, str(tmp_path / "second"), str(tmp_path / "out"))
    assert [
        row.line_text
        for row in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    ] == ["earlier junk"]
