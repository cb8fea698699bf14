"""Lines that a site repeats on many of its pages: menus, notices and other page furniture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import free_name, read_table, save

#: Share of a site's pages above which a line is furniture, and the fewest pages that show it.
RATIO = 0.05
LEAST_PAGES = 3


def _key(text):
    """96 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def _line_key(line):
    """The key of a line without the white space around it."""
    return _key(F.regexp_replace(line, r"^\s+|\s+$", ""))


def drop_site_lines(
    pages: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """The pages without the lines that more than ``ratio`` of their site's pages contain.

    Takes ``doc_id`` (unique, not null), ``text`` and the ``site`` column; all columns are returned,
    with ``n_chars`` renewed where there is one.  Pages without a site form one site of their own.
    Pages of a site with the same text count as one, so copies do not make their lines furniture.
    Null text stays null and blank lines stay.  A page stays whole if nothing but blank lines would be left.
    """
    name, total = free_name(pages, "common"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site")
    lines = pages.select("doc_id", total, _key("text").alias("page"), F.explode(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S")), _line_key))).alias("line"))
    sites = save(pages.select(total, _key("text").alias("page")).distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages")))
    enough = (F.col("shown") >= least_pages) & (F.col("shown") > ratio * F.col("pages"))
    # Copies included, few lines are on enough pages; only those are counted by different pages.
    frequent = save(
        lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("shown")).where(F.col("shown") >= least_pages)
        .join(sites, "site").where(enough).select("site", "line", "pages"))
    shown = save(lines.join(frequent, ["site", "line"]))
    common = save(
        shown.select("site", "line", "pages", "page").distinct().groupBy("site", "line", "pages")
        .agg(F.count(F.lit(1)).alias("shown")).where(enough).select("site", "line"))
    found = shown.join(common, ["site", "line"]).groupBy("doc_id").agg(F.collect_set("line").alias(name))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(name, _line_key(x))), "\n")
    text = F.when(F.col(name).isNotNull() & kept.rlike(r"\S"), kept).otherwise(F.col("text"))
    cleaned = pages.join(found, "doc_id", "left").withColumn("text", text)
    if "n_chars" in pages.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(pages.schema["n_chars"].dataType))
    return cleaned.select(*pages.columns)


def site_cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_site_lines(read_table(spark, folder, "documents"))
