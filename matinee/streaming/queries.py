"""Run the streaming queries over the data currently available in a feed directory.

When rerun with the same ``root``, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from matinee.plans.deliveries import read_delivered_ratings
from matinee.plans.lake import MOVIES, Lake
from matinee.schema import NAME_COLUMNS
from matinee.sources.feeds import feed_path, read_films, stream_feed
from matinee.streaming import directors, kpis, loads, ratings
from matinee.streaming.runner import live_table


def stream_landed_ratings(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load each delivered ratings file into the raw zone exactly once."""
    lake = Lake(spark, root)
    files_df = stream_feed(spark, folder, "landing_files")
    loads.start_ratings_load(
        lake, files_df, feed_path(folder, "landing_lines")
    ).awaitTermination()
    return read_delivered_ratings(lake)


def stream_clean_updates(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Clean and deduplicate incremental exports and write them to a table."""
    lake = Lake(spark, root)
    loads.start_export_cleaning(
        lake, stream_feed(spark, folder, "movie_updates")
    ).awaitTermination()
    return lake.read(loads.CLEANED_EXPORTS).drop("batch")


def stream_sales_by_season(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the sales-by-season table from a stream of raw movie rows."""
    lake = Lake(spark, root)
    kpis.start_season_sales(
        lake, stream_feed(spark, folder, "movies")
    ).awaitTermination()
    return live_table(lake, kpis.SEASON_SALES).read()


def stream_top_films(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the top 100 films by latest reported revenue."""
    lake = Lake(spark, root)
    kpis.start_top_films(
        lake, stream_feed(spark, folder, "movie_updates")
    ).awaitTermination()
    return live_table(lake, kpis.TOP_FILMS).read()


def stream_director_ranking(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the director ranking from a stream of corrections."""
    lake = Lake(spark, root)
    lake.write_if_absent(MOVIES.table, read_films(spark, folder))
    directors.start_director_ranking(
        lake, stream_feed(spark, folder, "movie_updates")
    ).awaitTermination()
    return directors.read_director_ranking(lake)


def stream_daily_update_quality(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the daily data quality metrics for the export feed."""
    lake = Lake(spark, root)
    kpis.start_update_quality(
        lake, stream_feed(spark, folder, "movie_updates")
    ).awaitTermination()
    return live_table(lake, kpis.UPDATE_QUALITY).read()


def stream_ratings_by_genre(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the average audience rating per genre from a stream of ratings."""
    lake = Lake(spark, root)
    films_df = read_films(spark, folder, *NAME_COLUMNS)
    ratings.start_genre_ratings(
        lake, stream_feed(spark, folder, "ratings"), films_df
    ).awaitTermination()
    return live_table(lake, ratings.GENRE_RATINGS).read()
