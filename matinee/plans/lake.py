"""Data lake layout: table definitions, storage paths and required columns."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from matinee.operators import cleaning, kpis
from matinee.schema import REQUIRED_FILM_COLUMNS, REQUIRED_RATING_COLUMNS
from matinee.storage.filesystem import (
    OwnedFolder,
    list_child_names,
    create_marker,
    escape_glob,
    is_write_complete,
)
from matinee.storage.scratch import new_scratch_path
from matinee.storage.tables import write_parquet, write_table

log = logging.getLogger(__name__)

_OUTDATED_MARKER = "_OUTDATED"


@dataclass(frozen=True)
class Source:
    """An upstream system whose CSV exports are loaded into one raw table."""

    name: str
    label: str
    description: str
    manifest: str
    table: str
    required_columns: tuple[str, ...]
    convert: Callable[[DataFrame], DataFrame]
    optional: bool = False
    revenue_column: str | None = None

    @property
    def landing(self) -> str:
        """The landing folder for the source's latest export."""
        return f"landing/{self.label}"


@dataclass(frozen=True)
class Report:
    """A curated table, with its build function and the film columns it requires besides title and genre."""

    table: str
    build: Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...] = ()
    revenue_column: str | None = None

    @property
    def name(self) -> str:
        """The table name without its path prefix."""
        return self.table.rpartition("/")[2]


# Downstream consumers depend on the labels and paths below.
MOVIES = Source(
    name="movies",
    label="kaggle_movies",
    description="Films with their budgets, box office and review scores",
    manifest="landing/meta_kaggle.json",
    table="raw/movies/kaggle",
    required_columns=REQUIRED_FILM_COLUMNS,
    convert=cleaning.convert_movies,
    revenue_column="global_box_office",
)
RATINGS = Source(
    name="ratings",
    label="imdb_csv",
    description="Audience ratings by title and year",
    manifest="landing/meta_imdb.json",
    table="raw/movies/imdb",
    required_columns=REQUIRED_RATING_COLUMNS,
    convert=cleaning.convert_ratings,
    optional=True,
)
SOURCES = (MOVIES, RATINGS)

REVENUE_BY_FILM = Report(
    "curated/kpi_roi/revenue_por_pelicula",
    kpis.revenue_by_film,
    needs=("release_year", "production_budget", "us_box_office", "global_box_office"),
    revenue_column="global_box_office",
)
ROI_BY_GENRE = Report(
    "curated/kpi_roi/roi_por_genero",
    kpis.roi_by_genre,
    needs=("production_budget", "global_box_office"),
    revenue_column="revenue_total",
)
SALES_BY_SEASON = Report(
    "curated/kpi_temporada/ventas_por_temporada",
    kpis.sales_by_season,
    needs=("global_box_office",),
    revenue_column="revenue_total",
)
TOP_FILMS = Report(
    "curated/kpi_temporada/top_peliculas",
    kpis.top_films,
    needs=("release_year", "global_box_office"),
    revenue_column="global_box_office",
)
DIRECTOR_RANKING = Report(
    "curated/kpi_directores/ranking_directores",
    kpis.director_ranking,
    needs=("director", "global_box_office"),
    revenue_column="revenue_total",
)
OPENING_BY_FILM = Report(
    "curated/kpi_arranque/arranque_por_pelicula",
    kpis.opening_by_film,
    needs=("release_year", "us_box_office", "opening_day_sales"),
)
OPENING_BY_GENRE = Report(
    "curated/kpi_arranque/arranque_por_genero",
    kpis.opening_by_genre,
    needs=("us_box_office", "opening_day_sales"),
)
REPORTS = (
    REVENUE_BY_FILM,
    ROI_BY_GENRE,
    SALES_BY_SEASON,
    TOP_FILMS,
    DIRECTOR_RANKING,
    OPENING_BY_FILM,
    OPENING_BY_GENRE,
)


class Lake:
    """Reads and writes tables under a root URI, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "lake")

    def path(self, table: str) -> str:
        """Return the table's full path."""
        return f"{self.root}/{table}"

    def holds(self, table: str) -> bool:
        """Return whether the table, or a standby copy from ``rewrite``, has been fully written."""
        return is_write_complete(self.spark, self._readable(table))

    def read(self, table: str) -> DataFrame:
        """Read a table from the lake."""
        return self.spark.read.parquet(self._readable(table))

    def read_in_order(self, table: str, schema: StructType) -> DataFrame:
        """Read a sorted table in its written order, without a shuffle. A plain scan orders files by size."""
        folder = self._readable(table)
        part_files = [
            name
            for name in list_child_names(self.spark, folder)
            if name.startswith("part-")
        ]
        part_files.sort(key=lambda name: (int(name.split("-")[1]), name))
        scans = [
            self.spark.read.schema(schema).parquet(escape_glob(f"{folder}/{name}"))
            for name in part_files
        ]
        while len(scans) > 1:
            scans = [
                reduce(DataFrame.union, scans[start : start + 2])
                for start in range(0, len(scans), 2)
            ]
        return scans[0]

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        stored_df = write_table(df, self.path(table))
        for standby in self._standbys(table):
            create_marker(self.spark, f"{standby}/{_OUTDATED_MARKER}")
        log.info("Replaced %s.", self.path(table))
        return stored_df

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with data derived from it, keeping it readable if interrupted at any point.

        The data is first written to a standby copy, which serves reads until the table is fully written.
        """
        version = len(list_child_names(self.spark, f"{self.path(table)}.standby"))
        standby = OwnedFolder(self.spark, f"{self.path(table)}.standby/{version:08d}")
        write_parquet(df, standby.path, "append")
        self.write(table, self.spark.read.schema(df.schema).parquet(standby.path))
        standby.remove()

    def finish_rewrite(self, table: str) -> None:
        """Complete any ``rewrite`` that was interrupted after writing its standby copy."""
        if self._standbys(table):
            self.write(table, self.read(table))

    def write_if_absent(self, table: str, df: DataFrame) -> None:
        """Write a table unless a complete one already exists."""
        if not self.holds(table):
            self.write(table, df)

    def publish(self, report: Report, films: DataFrame) -> DataFrame:
        """Overwrite a curated table in the report's sort order and return the stored rows."""
        return self.write(report.table, report.build(films))

    def inventory(
        self, entries: Sequence[Source | Report] = (*SOURCES, *REPORTS)
    ) -> DataFrame:
        """Return ``(table_path, row_count, revenue_sum)`` for each of the given tables that exists."""
        summaries = [
            self._summary(entry) for entry in entries if self.holds(entry.table)
        ]
        if not summaries:
            raise FileNotFoundError(f"No table has been stored under {self.root}.")
        return reduce(DataFrame.union, summaries)

    def _readable(self, table: str) -> str:
        return max(self._standbys(table), default=self.path(table))

    def _standbys(self, table: str) -> list[str]:
        """List the fully written standby copies that have not been superseded by a table write."""
        standby_root = f"{self.path(table)}.standby"
        paths = [
            f"{standby_root}/{name}"
            for name in list_child_names(self.spark, standby_root)
        ]
        complete_paths = [path for path in paths if is_write_complete(self.spark, path)]
        return [
            path
            for path in complete_paths
            if _OUTDATED_MARKER not in list_child_names(self.spark, path)
        ]

    def _summary(self, entry: Source | Report) -> DataFrame:
        # A column missing from the Parquet files is read as null, so its sum is null.
        revenue_column = entry.revenue_column or "no_revenue"
        stored_df = self.spark.read.schema(f"{revenue_column} double").parquet(
            self._readable(entry.table)
        )
        return stored_df.agg(
            lit(entry.table).alias("table_path"),
            count("*").alias("row_count"),
            F.sum(revenue_column).alias("revenue_sum"),
        )
