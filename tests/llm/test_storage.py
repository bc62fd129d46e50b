"""Tests for temporary session settings applied while writing large tables."""

from matinee.llm.storage import low_disk_usage


def test_low_disk_usage_unsets_codec_on_exit(spark):
    session = spark.newSession()
    codec_key = "spark.sql.parquet.compression.codec"
    with low_disk_usage(session):
        assert session.conf.get(codec_key) == "zstd"
    assert session.conf.get(codec_key, None) is None
