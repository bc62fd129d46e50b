"""Test landing, parsing and loading deliveries. The malformed lines in these tests are synthetic."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from matinee.operators.records import RecordTooLarge
from matinee.plans.deliveries import land_deliveries, load_delivered_movies
from matinee.plans.lake import RATINGS
from matinee.quality.files import infer_file_schemas, landing_line_audit
from matinee.sources.deliveries import scan_deliveries
from matinee.sources.feeds import read_deliveries
from matinee.sources.text_files import read_csv_as_deliveries
from matinee.streaming.runner import session_settings
from tests import odd_feed
from tests.support import (
    disable_broadcast_and_coalescing,
    assert_rows,
    create_feed_df,
    get_physical_plan,
    collect_rows,
)


def create_landing_tables(spark, file_contents, dialect="backslash"):
    """Build the landing files and lines DataFrames from movie files given as ``{file_id: text}``."""
    files, lines = [], []
    for file_id, text in file_contents.items():
        header, *data_lines = text.split("\n") if text else [None]
        metadata = {
            "source_name": "movies",
            "file_name": f"{file_id}.csv",
            "dialect": dialect,
            "header_line": header,
        }
        files.append(
            {"file_id": file_id, "arrived_at": datetime(2025, 1, 1), **metadata}
        )
        lines += [{"file_id": file_id, "line_text": line} for line in data_lines]
    lines = [{**line, "line_id": 7 * i} for i, line in enumerate(lines)]
    random.Random(0).shuffle(lines)
    return create_feed_df(spark, "landing_files", files), create_feed_df(
        spark, "landing_lines", lines
    )


def read_landed_text(folder):
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('ab ,"\\\n', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(3000)
    ]
    rows.append(["many lines\n" * 2000, 'long, "quoted" ' * 5000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["C", "A", "B"], *rows])

    with disable_broadcast_and_coalescing(spark):
        parsed_df = scan_deliveries(
            *create_landing_tables(spark, {1: buffer.getvalue()}, "doubled"),
            ["a", "b", "c", "absent"],
        )
        assert_rows(
            parsed_df, [(1, a or None, b or None, c or None, None) for c, a, b in rows]
        )


def test_malformed_lines_do_not_affect_adjacent_records(spark):
    text = 'A,B\n"x, \\"y\\"", z \n\n  \n"cut, short\nlone\n1,2,3\n"",\nA,B'
    files_df, lines_df = create_landing_tables(spark, {1: text})
    assert_rows(
        scan_deliveries(files_df, lines_df, ["a", "b"]).drop("file_id"),
        [
            ('x, "y"', " z "),
            ("cut, short", None),
            ("lone", None),
            ("1", "2"),
            (None, None),
            ("A", "B"),
        ],
    )
    assert collect_rows(landing_line_audit(files_df, lines_df)) == [
        (1, 8, 2, 0, 6, 2, 1, 1)
    ]


def test_reads_csv_files_as_deliveries(spark, tmp_path):
    records = [(f"Film {i}", f"line one\nline {i}") for i in range(2000)]
    with open(tmp_path / "long (1)+.csv", "w", newline="") as file:
        csv.writer(file).writerows([("Title", "Synopsis"), *records])
    (tmp_path / "other.csv").write_text("Genre,TITLE\nWar,Alpha\n")
    (tmp_path / "empty.csv").write_text("")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        files_df, lines_df = read_csv_as_deliveries(
            spark, str(tmp_path), "movies", "doubled"
        )
    headers = dict(collect_rows(files_df.select("file_name", "header_line")))
    assert headers == {
        "long (1)+.csv": "Title,Synopsis",
        "other.csv": "Genre,TITLE",
        "empty.csv": None,
    }
    assert_rows(
        scan_deliveries(files_df, lines_df, ["title", "synopsis"]).drop("file_id"),
        [*records, ("Alpha", None)],
    )


def test_single_incompatible_value_widens_inferred_type(spark):
    columns = [
        ("int", "+2147483647", "-007"),
        ("bigint", "1", "2147483648"),
        ("double", "1", "9223372036854775808"),
        ("double", " 1", "NaN"),
        ("double", "1e999", ".5"),
        ("date", "2000-02-29", ""),
        ("timestamp", "2000-02-29", "2001-01-01T23:59:59Z"),
        ("string", "2001-02-29", "2001-01-01"),
        ("string", "2001-01-01 24:00:00", "2001-01-01"),
        ("string", "2001", "2001-01-01"),
        ("string", "1999-2000", "1"),
        ("string", "", ""),
    ]
    expected_types, *records = zip(*columns)
    schema_df = infer_file_schemas(
        *create_landing_tables(
            spark, {1: "\n".join(map(",".join, [expected_types, *records]))}
        )
    )
    assert (
        tuple(row.inferred_type for row in schema_df.orderBy("column_no").collect())
        == expected_types
    )


def test_landed_files_match_source_contents(spark, lake, odd_folder):
    tables = odd_feed.tables()
    sorted_lines = sorted(tables["landing_lines"], key=lambda line: line["line_id"])
    with disable_broadcast_and_coalescing(spark):
        records = land_deliveries(
            lake, *read_deliveries(spark, odd_folder), {"ratings": "Votes"}
        ).collect()

    files_by_name = {
        file["file_name"]: file
        for file in tables["landing_files"]
        if file["source_name"] != "posters"
    }
    assert sorted(record.archivo for record in records) == sorted(files_by_name)
    assert len({record.fecha_ingesta for record in records}) == 1
    for record in records:
        file = files_by_name[record.archivo]
        lines = [
            line["line_text"]
            for line in sorted_lines
            if line["file_id"] == file["file_id"]
        ]
        lines = lines if file["header_line"] is None else [file["header_line"], *lines]
        assert Path(record.hdfs_path).is_dir()
        assert read_landed_text(record.hdfs_path) == "".join(
            f"{line}\n" for line in lines
        )
        assert record.filas_aprox == len(lines) - 1
        assert (
            (record.fuente == "imdb_csv")
            == (record.descripcion == "Votes")
            == (file["source_name"] == "ratings")
        )


def test_landing_rerun_overwrites_only_redelivered_files(spark, lake, caplog):
    first_run_df = land_deliveries(
        lake, *create_landing_tables(spark, {1: "A\nold", 2: "A\nold", 3: "A\nold"})
    )
    folders = sorted(record.hdfs_path for record in first_run_df.collect())
    second_run_df = land_deliveries(
        lake, *create_landing_tables(spark, {1: "A\nnew", 2: ""})
    )

    assert [read_landed_text(folder) for folder in folders] == [
        "A\nnew\n",
        "",
        "A\nold\n",
    ]
    assert_rows(
        second_run_df.select("archivo", "filas_aprox"), [("1.csv", 1), ("2.csv", -1)]
    )
    assert "optional source ratings" in caplog.text and not lake.holds(RATINGS.manifest)


def test_landing_fails_without_a_movies_file(spark, lake):
    with pytest.raises(FileNotFoundError, match="movies"):
        land_deliveries(lake, *create_landing_tables(spark, {}))


def test_reload_overwrites_only_rows_from_redelivered_files(spark, lake, caplog):
    header = "Title,Genre\n"
    file_contents = {
        1: header + "A,War",
        2: header + "B,War",
        3: header + "A,War",
        4: "Title\nD",
        5: "Title,title ",
        6: "",
    }
    load_delivered_movies(lake, *create_landing_tables(spark, file_contents))
    assert sorted(
        message for message in caplog.messages if message.startswith("Skipping")
    ) == [
        "Skipping 4.csv: its header lacks genre.",
        "Skipping 5.csv: its header names a column twice.",
        "Skipping 6.csv: it has no header.",
    ]

    result = load_delivered_movies(
        lake,
        *create_landing_tables(
            spark, {1: header + "C,War\nC,War,surplus\n\nC,", 2: header + ",War"}
        ),
    )
    assert_rows(
        result.rows.select("file_id", "title", "production_budget"),
        [(1, "C", None), (3, "A", None)],
    )
    assert_rows(result.counts, [(1, "1.csv", 3, 1), (2, "2.csv", 1, 0)])


def test_multiline_record_boundaries_are_computed_once(spark):
    plan = get_physical_plan(
        scan_deliveries(
            *create_landing_tables(spark, {1: 'Title\n"a\nb"\nc'}, "doubled"), ["title"]
        )
    )
    assert "Window" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_oversized_record_raises_error_with_file_and_line(spark, monkeypatch):
    monkeypatch.setattr("matinee.operators.records.MAX_RECORD_BYTES", 50)
    with pytest.raises(RecordTooLarge, match="line 7 of file 1 has 107 bytes"):
        scan_deliveries(
            *create_landing_tables(
                spark, {1: 'Title\nfine\n"stray' + "\nmore" * 20}, "doubled"
            ),
            ["title"],
        )
