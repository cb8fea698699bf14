"""Top-k with an explicit, total order and a 1-based rank column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows), so only k rows per task reach the final merge; the rank window then
    runs over those k rows alone.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
