"""Landed feeds: read with explicit schemas, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.schemas import FEED_SCHEMAS


def feed_path(feed_dir: str, kind: str) -> str:
    return f"{feed_dir.rstrip('/')}/{kind}.parquet"


def read_feed(spark: SparkSession, kind: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed feed (``team_list``, ``rosters``, ...) with its fixed schema.

    ``fmt`` may be ``parquet``, ``json`` or ``csv`` (with a header line); all
    formats get the same schema, so column types never depend on the file.
    """
    schema = FEED_SCHEMAS[kind]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def read_feeds(spark: SparkSession, feed_dir: str, kinds) -> dict[str, DataFrame]:
    return {kind: read_feed(spark, kind, feed_path(feed_dir, kind)) for kind in kinds}
