"""Tests for CSV reads and ingestion manifests."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from matinee.sources.csv_files import scan_csv
from matinee.sources.manifests import ingest_manifest, write_manifest
from tests.support import assert_rows, collect_rows


def test_scan_csv_infers_schema_unless_provided(spark, tmp_path):
    (tmp_path / "films.csv").write_text(
        'Title,Year,Rating\n"Say \\"When\\", Now",1999,7.5\n'
    )
    inferred_df = scan_csv(spark, str(tmp_path / "*.csv"), optional=True)
    assert inferred_df.dtypes == [
        ("Title", "string"),
        ("Year", "int"),
        ("Rating", "double"),
    ]
    assert collect_rows(inferred_df) == [('Say "When", Now', 1999, 7.5)]
    string_df = scan_csv(
        spark, str(tmp_path), schema="title string, year string, rating string"
    )
    assert collect_rows(string_df.select("year")) == [("1999",)]


def test_missing_source_raises_unless_optional(spark, tmp_path, caplog):
    assert scan_csv(spark, str(tmp_path / "absent.csv"), optional=True) is None
    assert scan_csv(spark, str(tmp_path / "*.csv"), optional=True) is None
    assert "absent.csv" in caplog.text
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_csv(spark, str(tmp_path / "absent.csv"))


def test_manifest_counts_lines_and_overwrites_previous_manifest(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    file_contents = {
        "a (1)+ñ.csv": 'Title\n\n"two\nlines"\nno line end',
        "header.csv": "Title\n",
        "empty.csv": "",
    }
    for name, text in file_contents.items():
        (folder / name).write_text(text)
    ingested_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)

    write_manifest(
        ingest_manifest(spark, str(folder), "older", "replaced"),
        str(tmp_path / "meta.json"),
    )
    manifest_df = write_manifest(
        ingest_manifest(spark, str(folder), "shop", "Films", ingested_at),
        str(tmp_path / "meta.json"),
    )
    assert_rows(
        manifest_df,
        [
            (
                "shop",
                name,
                f"file:{folder / name}",
                ingested_at,
                row_count,
                "csv",
                "Films",
            )
            for name, row_count in zip(file_contents, (4, 0, -1))
        ],
    )
