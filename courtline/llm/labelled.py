"""The labelled documents that classifiers may learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id="doc_id"):
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learning_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents outside the held-out quarter.

    The choice depends on the ids alone, so it is the same on every run.  Rows without a label or text are left out.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
