"""End-to-end tests for building the data lake from CSV files."""

import csv
import logging
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from matinee import cli
from matinee.operators.cleaning import HeaderError, clean_movies
from matinee.plans import queries as plans
from matinee.plans.build import build_lake, load_source
from matinee.plans.lake import (
    MOVIES,
    RATINGS,
    REPORTS,
    REVENUE_BY_FILM,
    ROI_BY_GENRE,
    SALES_BY_SEASON,
    TOP_FILMS,
    Report,
)
from matinee.schema import FILM_COLUMNS
from matinee.sources.feeds import read_feed
from matinee.sources.landing import read_landed_files
from matinee.sources.manifests import read_manifest
from matinee.streaming.runner import session_settings
from tests import odd_feed
from tests.support import (
    disable_broadcast_and_coalescing,
    assert_rows,
    create_feed_df,
    get_physical_plan,
    collect_rows,
)

MOVIES_CSV = (
    "Title,Genre,Director, Release Year ,Release Date,Production Budget,US Box Office,Global Box Office,"
    """Opening Day Sales,First Week US Sales,IMDb Rating,Rotten Tomatoes Score
Alpha,Action,Ana,1999,1999-12-17,100,200,400,30,80,8.0,90
Alpha,Action,Ana,1999,1999-12-17,100,200,400,30,80,8.0,90
Beta,Action,Ana,2000,2000-03-01,100,100,200,8,40,6.0,70
Gamma,Action,Bo,2005,2005-06-30,50,100,,7,20,,
Delta,Action,,2010,2010-11-30,200,100,300,0,,7.0,55
Epsilon,Drama,Bo,2011,,0,50,500,60,60,,80
Zeta,Drama,Cy,2019,15-02-2019,N/A,0,100,5,5,5.5,40
Eta,Drama,Cy,2020,2020-02-29,40,50,100,7,20,6.5,60
,Drama,Cy,2001,2001-01-01,10,10,10,1,1,5.0,50
Theta,,Cy,2001,2001-01-01,10,10,10,1,1,5.0,50
Iota,Drama,Cy,unknown,2001-01-01,10,10,10,1,1,5.0,50
"""
)
RATINGS_CSV = (
    "Title,Rating,Year\nAlpha,7.5,1999\nAlpha,7.5,1999\n\nBeta,N/A,unknown\n,5.0,2001\n"
)

# Computed manually from MOVIES_CSV, in the order the rows are stored.
EXPECTED = {
    "revenue_por_pelicula": [
        ("Alpha", 1999, "Action", 400, 200, 100, 3.0),
        ("Delta", 2010, "Action", 300, 100, 200, 0.5),
        ("Beta", 2000, "Action", 200, 100, 100, 1.0),
        ("Eta", 2020, "Drama", 100, 50, 40, 1.5),
        ("Gamma", 2005, "Action", 0, 100, 50, -1.0),
    ],
    "roi_por_genero": [("Drama", 1.5, 1.5, 1, 100), ("Action", 0.875, 0.75, 4, 900)],
    "ventas_por_temporada": [
        ("sin_fecha", 600, 300, 2),
        ("verano_uy", 500, 250, 2),
        ("primavera", 300, 300, 1),
        ("otono", 200, 200, 1),
        ("invierno", 0, 0, 1),
    ],
    "top_peliculas": [
        ("Epsilon", "Drama", 2011, 500),
        ("Alpha", "Action", 1999, 400),
        ("Delta", "Action", 2010, 300),
        ("Beta", "Action", 2000, 200),
        ("Eta", "Drama", 2020, 100),
        ("Zeta", "Drama", 2019, 100),
        ("Gamma", "Action", 2005, 0),
    ],
    "ranking_directores": [
        ("Bo", 1, 500, 500, None, 500 * math.log(2)),
        ("Ana", 2, 300, 600, 7.0, 300 * math.log(3)),
        ("Cy", 2, 100, 200, 6.0, 100 * math.log(3)),
    ],
    "arranque_por_pelicula": [
        ("Epsilon", "Drama", 2011, 60, 50, 1.2, "explota_y_cae"),
        ("Alpha", "Action", 1999, 30, 200, 0.15, "explota_y_cae"),
        ("Eta", "Drama", 2020, 7, 50, 0.14, "arranque_normal"),
        ("Beta", "Action", 2000, 8, 100, 0.08, "arranque_normal"),
        ("Gamma", "Action", 2005, 7, 100, 0.07, "traccion_sostenida"),
    ],
    "arranque_por_genero": [
        ("Action", "arranque_normal", 1),
        ("Action", "explota_y_cae", 1),
        ("Action", "traccion_sostenida", 1),
        ("Drama", "arranque_normal", 1),
        ("Drama", "explota_y_cae", 1),
    ],
}


@pytest.fixture
def write_csv(tmp_path):
    def write(name, text):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode() if isinstance(text, str) else text)
        return str(tmp_path / name)

    return write


@pytest.fixture
def tiny_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        yield


def read_stored_rows(folder):
    """Read a Parquet table's rows as tuples, in part file order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        tuple(row.values()) for part in parts for row in pq.read_table(part).to_pylist()
    ]


def read_landed_splits(lake, source):
    split_paths = Path(lake.path(f"landing/{source.label}")).glob(
        "*/landed_offset=*/part-*"
    )
    return [
        path.read_bytes()
        for path in sorted(
            split_paths, key=lambda path: int(path.parent.name.split("=")[1])
        )
    ]


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_build_writes_all_tables_with_expected_row_order(
    spark, lake, write_csv, caplog
):
    movies_path = write_csv("movies.csv", MOVIES_CSV)
    ratings_path = write_csv("my ratings.csv", RATINGS_CSV)
    with caplog.at_level(logging.INFO, "matinee"):
        inventory = {
            row.table_path: row[1:]
            for row in build_lake(spark, movies_path, lake.root, ratings_path).collect()
        }

    for report in REPORTS:
        assert_rows(
            read_stored_rows(lake.path(report.table)),
            EXPECTED[report.name],
            ordered=True,
        )
        assert inventory[report.table][0] == len(EXPECTED[report.name])
    assert inventory[MOVIES.table] == (7, 1600) and inventory[RATINGS.table] == (
        2,
        None,
    )
    assert_rows(lake.read(RATINGS.table), [("Alpha", 7.5, 1999), ("Beta", None, None)])
    assert "movies: 11 rows read, 7 left after cleaning." in caplog.messages

    assert read_landed_splits(lake, MOVIES) == [MOVIES_CSV.encode()]
    assert read_landed_splits(lake, RATINGS) == [RATINGS_CSV.encode()]
    manifest_df = read_manifest(spark, lake.path("landing/*.json")).select(
        "fuente", "archivo", "filas_aprox", "formato"
    )
    assert_rows(
        manifest_df,
        [
            ("kaggle_movies", "movies.csv", 11, "csv"),
            ("imdb_csv", "my ratings.csv", 5, "csv"),
        ],
    )


def test_rerun_recovers_from_failed_build_and_preserves_ratings(
    spark, lake, write_csv, caplog
):
    build_lake(
        spark,
        write_csv("movies.csv", MOVIES_CSV),
        lake.root,
        write_csv("ratings.csv", RATINGS_CSV),
    )
    ratings_mtimes = [
        get_file_mtimes(lake.path(folder))
        for folder in (RATINGS.table, RATINGS.manifest)
    ]
    updated_path = write_csv(
        "newer.csv", MOVIES_CSV + "Kappa,War,Di,2021,2021-07-01,10,20,1000,1,2,9.0,99\n"
    )

    failing_report = Report(
        TOP_FILMS.table,
        lambda films_df: films_df.filter("assert_true(title = '') IS NULL"),
    )
    with pytest.raises(Exception, match="is not true"):
        build_lake(
            spark,
            updated_path,
            lake.root,
            reports=[REVENUE_BY_FILM, ROI_BY_GENRE, failing_report],
        )
    assert not lake.holds(TOP_FILMS.table)

    recovered_inventory = collect_rows(
        build_lake(spark, updated_path, lake.root, f"{updated_path}.missing")
    )
    baseline_inventory = collect_rows(
        build_lake(spark, updated_path, f"{lake.root}-other")
    )
    assert_rows(recovered_inventory, [*baseline_inventory, (RATINGS.table, 2, None)])
    assert collect_rows(
        read_manifest(spark, lake.path(MOVIES.manifest)).select("archivo")
    ) == [("newer.csv",)]
    assert [
        get_file_mtimes(lake.path(folder))
        for folder in (RATINGS.table, RATINGS.manifest)
    ] == ratings_mtimes
    assert any("newer.csv.missing" in message for message in caplog.messages)


def test_writes_nothing_if_file_or_required_column_is_missing(
    spark, lake, write_csv, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build_lake(spark, str(tmp_path / "absent.csv"), lake.root)
    with pytest.raises(HeaderError, match="lacks the columns director$"):
        build_lake(
            spark,
            write_csv("renamed.csv", MOVIES_CSV.replace("Director", "Helmer")),
            lake.root,
        )
    with pytest.raises(HeaderError, match="lacks the columns title$"):
        build_lake(
            spark,
            write_csv("movies.csv", MOVIES_CSV),
            lake.root,
            write_csv("ratings.csv", "Rating\n7\n"),
        )
    assert load_source(lake, RATINGS, str(tmp_path / "absent.csv")) is None
    assert not Path(lake.root).exists()


def test_loads_multi_file_export_from_directory(lake, write_csv, tmp_path):
    header, *records = MOVIES_CSV.splitlines(keepends=True)
    for name, part in (("a", records[:1]), ("b", records[1:]), ("c", [])):
        write_csv(f"export/{name}.csv", "".join([header, *part]))
    result = load_source(lake, MOVIES, str(tmp_path / "export"))
    assert (result.rows_read, result.rows_clean) == (11, 7)
    manifest_df = read_manifest(lake.spark, lake.path(MOVIES.manifest)).select(
        "archivo", "filas_aprox"
    )
    assert_rows(manifest_df, [("a.csv", 1), ("b.csv", 10), ("c.csv", 0)])


def test_rejects_export_with_mismatched_headers(lake, write_csv, tmp_path):
    write_csv("export/a.csv", "Title,Genre\nAlpha,War\n")
    write_csv("export/b.csv", "Genre,Title\nWar,Beta\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_source(lake, MOVIES, str(tmp_path / "export"))


def test_preserves_extra_columns_with_special_or_empty_names(lake, write_csv):
    result = load_source(
        lake,
        MOVIES,
        write_csv("movies.csv", "\ufeffTitle,Genre,No. of `Cuts` (US),\nAlpha,War,2,x"),
    )
    assert result.rows.columns == ["title", "genre", "no._of_`cuts`_(us)", "_c3"]
    assert collect_rows(result.rows) == [("Alpha", "War", "2", "x")]


def test_landing_splits_large_file_and_preserves_bytes(lake, write_csv, tiny_splits):
    # The Latin-1 text and repeated mid-file header are synthetic and verify that landing preserves the raw bytes.
    records = [f"Año {number};{number % 10}\r\n" for number in range(9000)]
    content = "".join(
        ["Title;Rating\r\n", *records[:5000], "Title;Rating\r\n", *records[5000:]]
    ).encode("latin-1")
    result = load_source(
        lake, RATINGS, write_csv("ratings.csv", content), sep=";", encoding="ISO-8859-1"
    )

    splits = read_landed_splits(lake, RATINGS)
    assert len(splits) > 3 and b"".join(splits) == content
    assert_rows(
        result.rows,
        [
            ("Title", None),
            *((f"Año {number}", float(number % 10)) for number in range(9000)),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landing_preserves_multiline_records_across_splits(
    spark, lake, tmp_path, tiny_splits, line_end
):
    movies = [
        {**row, "synopsis": f'{row["title"]}\n\n"next",\r\nlast'}
        for row in odd_feed.tables()["movies"]
    ]
    with open(tmp_path / "movies.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, FILM_COLUMNS, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(movies)

    result = load_source(
        lake, MOVIES, str(tmp_path / "movies.csv"), multiLine=True, escape='"'
    )
    assert len(read_landed_splits(lake, MOVIES)) > 3
    # Spark's CSV reader normalizes the file's line terminator to LF, even inside quoted fields.
    normalized_rows = [
        {**row, "synopsis": row["synopsis"].replace(line_end, "\n")} for row in movies
    ]
    assert_rows(
        result.rows, clean_movies(create_feed_df(spark, "movies", normalized_rows))
    )


def test_cli_builds_lake_and_runs_jobs(
    spark, lake, write_csv, small_folder, tmp_path, capsys
):
    movies_path = write_csv("movies.csv", MOVIES_CSV.replace(",", ";"))
    with pytest.raises(SystemExit, match="lacks the columns"):
        cli.main(["build", "--movies", movies_path, "--root", lake.root])
    with pytest.raises(SystemExit, match="Path does not exist"):
        cli.main(["build", "--movies", f"{movies_path}.absent", "--root", lake.root])
    cli.main(
        ["build", "--movies", movies_path, "--root", lake.root, "--csv", "sep", ";"]
    )
    assert lake.read(MOVIES.table).count() == 7

    cli.main(
        [
            "run",
            "cleaning_audit",
            "--feed",
            small_folder,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert (
        read_stored_rows(tmp_path / "audit")[0][0]
        == read_feed(spark, small_folder, "movies").count()
    )
    cli.main(["jobs"])
    assert "holdover_candidates" in capsys.readouterr().out


def make_edge_case_csv(line_end, escape, stray_quotes):
    """Generate synthetic CSV text with multiline fields (one larger than a split) and stray mid-field quotes."""
    lines = [f"Año {number},Drama,plain" for number in range(2500)]
    for number in range(0, 2500, 3):
        lines[number] = (
            f'"Año, {number}",Drama,"a {escape}"b{escape}",\n\n{escape}"c{line_end}d"'
        )
    for number in stray_quotes:
        lines[number] = f'The {number}" Single,Music,"closed" and "not opened'
    lines[1200] = 'Long,Epic,"' + "on and on,\n" * 5000 + '"'
    return line_end.join(["Title,Genre,Synopsis", *lines])


@pytest.mark.parametrize(
    "line_end, escape, stray_quotes, encoding, mark",
    [
        ("\n", "\\", [100], "UTF-8", "\ufeff"),
        ("\r\n", '"', [100, 2000], "ISO-8859-1", ""),
        ("\r", '"', [], "UTF-8", ""),
    ],
)
def test_single_and_multi_split_loads_match_spark_csv_reader(
    spark, lake, write_csv, line_end, escape, stray_quotes, encoding, mark
):
    text = make_edge_case_csv(line_end, escape, stray_quotes)
    path = write_csv("movies.csv", (mark + text).encode(encoding))
    options = {"multiLine": True, "escape": escape, "encoding": encoding}
    expected = collect_rows(spark.read.csv(path, header=True, **options))
    for split_bytes, should_split in (("100m", False), ("20000", True)):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            result = load_source(lake, MOVIES, path, **options)
        assert_rows(result.rows, expected)
        assert (result.rows_read, result.rows_clean) == (2500, 2500)

        splits = read_landed_splits(lake, MOVIES)
        metadata = read_landed_files(spark, lake.path(MOVIES.landing)).first()
        assert (len(splits) > 5) == should_split and b"".join(splits) == (
            text + line_end[-1]
        ).encode(encoding)
        assert (metadata.lost_byte_order_mark, metadata.gained_last_line_end) == (
            bool(mark),
            True,
        )
        assert (metadata.line_end, metadata.filas_aprox) == (
            line_end,
            len(text.splitlines()) - 1,
        )


def test_published_table_is_read_in_order_without_shuffle(spark, lake, odd_folder):
    with disable_broadcast_and_coalescing(spark):
        revenue_df = plans.revenue_by_film(spark, odd_folder, lake.root)
    revenues = [row.global_box_office for row in revenue_df.collect()]
    assert len(revenue_df.inputFiles()) > 3 and revenues == sorted(
        revenues, reverse=True
    )
    assert "Exchange" not in get_physical_plan(revenue_df)


def test_cli_loads_files_with_different_headers(
    spark, lake, write_csv, tmp_path, caplog
):
    write_csv("movies/full.csv", MOVIES_CSV)
    write_csv(
        "movies/short [2].csv",
        'GLOBAL BOX OFFICE,Genre,Title\n5,War,"Say ""Hi""\nAgain"\n',
    )
    write_csv("movies/no genre.csv", "Title\nOmega\n")
    write_csv("movies/empty.csv", "")
    with pytest.raises(SystemExit, match="no movies file"):
        cli.main(["load", "--movies", str(tmp_path / "absent"), "--root", lake.root])
    cli.main(
        [
            "load",
            "--movies",
            str(tmp_path / "movies"),
            "--root",
            lake.root,
            "--doubled",
            "short*",
        ]
    )

    assert collect_rows(
        lake.read(MOVIES.table).filter("genre = 'War'").select("title")
    ) == [('Say "Hi"\nAgain',)]
    inventory = {row.table_path: row[1:] for row in lake.inventory().collect()}
    assert inventory[SALES_BY_SEASON.table] == (5, 1605) and inventory[
        TOP_FILMS.table
    ] == (7, 1600)
    manifest_df = read_manifest(spark, lake.path(MOVIES.manifest)).select(
        "archivo", "filas_aprox"
    )
    assert_rows(
        manifest_df,
        [
            ("full.csv", 11),
            ("short [2].csv", 2),
            ("no genre.csv", 1),
            ("empty.csv", -1),
        ],
    )
    assert (
        "short [2].csv cannot feed top_peliculas: its header lacks release_year."
        in caplog.messages
    )
    assert "Skipping no genre.csv: its header lacks genre." in caplog.messages
