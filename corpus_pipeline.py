"""Prepares a text corpus for training a language model: from raw documents to token ids.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the folder and applies
``STAGES`` in order.  Each stage is a function of the session, the documents that the stage before
kept, and the folder; all but the last return the columns that they got.  Documents without text
pass all stages, rows that occur twice are treated alike, and without documents there is nothing to return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import byte_pairs, leaks, quality, similar_sets, site_lines
from courtline.llm.tables import read_table, save

#: Documents with a lower probability of good quality go.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rules = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    rejected = quality.score_quality(docs, rules).where(f"score < {LEAST_QUALITY}").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the lines that a source repeats on many of its pages."""
    return site_lines.drop_site_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    copies = similar_sets.similar_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaked = leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to: ``doc_id, n_tokens, ids, text``.  Null text is empty."""
    return byte_pairs.decode(byte_pairs.encode(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
