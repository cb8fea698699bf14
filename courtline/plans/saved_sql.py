"""Run saved SQL files over the stored tables, with optional named parameters.

Statements are Spark SQL.  Named parameters are written ``:name`` and bound
by Spark (never spliced into the text); comments and a final ``;`` are fine.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtline.schemas import CORE_TABLES
from courtline.sources.store import Store

SAVED_DIR = Path(__file__).parent / "saved"


def register_tables(store: Store, names=CORE_TABLES) -> None:
    """Expose the stored tables as temporary views under their own names."""
    for name in names:
        store.read(name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, store: Store, text: str, params: dict | None = None) -> DataFrame:
    register_tables(store)
    statement = text.strip()
    if statement.endswith(";"):
        statement = statement[:-1]
    return spark.sql(statement, args=params or None)


def run_saved_query(spark: SparkSession, store: Store, path: str, params: dict | None = None) -> DataFrame:
    return run_sql(spark, store, Path(path).read_text(), params)
