"""Mixes documents so that sources, or any other groups, give wanted amounts of words.

Each document gets a rate, the number of times the mix should take it.  Of all rates that meet the wanted
amounts, entropy balancing takes those whose words are spread most like the words of all documents.  They
have the form ``exp(a + b + ...)`` with one number for the document's group in each column, so only these numbers
are unknown.  They are the solution of a convex problem, found by Newton steps: the numbers of one
column move together, each by its group's missing words over the words that react.  Each step is one aggregate
over the combinations of groups, whatever the number of documents.

Rates become copies by rounding some documents of a combination up and the others down.  Those rounded up are evenly
spaced in the order of size, so long and short documents keep their shares.  Where a group
is so small that its longest documents still tell, single documents make up for what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_table, save

WEIGHTS = 5, 2, 1
#: No document is taken more often, and no source gets more than this many times its words.
MOST = 3
#: Newton stops once no rate changes by more than this share, or after so many steps.
CLOSE, STEPS = 1e-7, 60
#: Groups that miss their target by a larger share after rounding are corrected by single documents.
NEAR = 0.001


def count_words(text="text"):
    """Words between white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(rows: DataFrame, *order) -> DataFrame:
    """The rows with their ``number`` from 0 in this order.  No task holds more than its part of the order."""
    ordered = save(rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return ordered.join(F.broadcast(before), "part").select(*rows.columns, (F.col("place") + F.col("before")).alias("number"))


def weighted_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """``group, group_size, target``: all words shared out among the groups of ``sizes (group, size)`` by weight.

    The weights go round in the order of the groups' names, null last.  A target stops at ``most`` times the
    group's size; what is left over is shared among the others by weight until none exceeds it.
    """
    groups = save(sizes.groupBy("group").agg(F.sum("size").alias("group_size")))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    groups = save(numbered(groups, F.col("group").asc_nulls_last()).select(
        "group", "group_size", F.element_at(listed, (F.col("number") % len(weights) + 1).cast("int")).alias("weight")))
    total, share, full = groups.agg(F.sum("group_size")).first()[0] or 0, 0.0, -1
    limit = F.col("group_size") * float(most)
    while True:
        over = F.col("weight") * share > limit
        row = groups.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, share = row[0] if full >= 0 else 0, (total - (row[1] or 0.0)) / row[2]
    return groups.select("group", "group_size", F.least(F.col("weight") * share, limit).alias("target"))


def balanced_rates(cells: DataFrame, targets: dict[str, DataFrame], most: float = MOST) -> DataFrame:
    """``cells`` with the ``rate`` of each.

    ``cells`` holds ``size`` and a column for each key of ``targets``, whose values are tables ``group, target``.
    Groups without a target keep their rate.  Targets that cannot be met together, or only by rates above
    ``most``, are met as nearly as the steps reach.
    """
    rate = F.least(F.exp("tilt"), F.lit(float(most)))
    state = cells.withColumn("tilt", F.lit(0.0))
    for _ in range(STEPS):
        worst = 0.0
        for column, wanted in targets.items():
            now = F.col("size") * rate
            # The step on the logarithm of the group's sum, which is nearly linear in the tilt.
            step = F.try_divide(F.log(F.try_divide("target", "now")) * F.col("now"), "slope")
            steps = state.groupBy(F.col(column).alias("of")).agg(
                F.sum(now).alias("now"), F.sum(F.when(F.exp("tilt") <= most, now)).alias("slope")
            ).join(wanted, F.col("of").eqNullSafe(F.col("group"))).select("of", F.greatest(F.lit(-20.0), F.least(F.lit(20.0), step)).alias("step"))
            moved = save(state.join(steps, F.col(column).eqNullSafe(F.col("of")), "left").select(
                *cells.columns, (F.col("tilt") + F.coalesce("step", F.lit(0.0))).alias("tilt"), F.abs("step").alias("moved")))
            worst = max(worst, moved.agg(F.max("moved")).first()[0] or 0.0)
            state = moved.drop("moved")
        if worst <= CLOSE:
            break
    return state.select(*cells.columns, rate.alias("rate"))


def round_to_copies(rated: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rated (doc_id, size, rate, ...)`` with a ``number`` and ``copies``: the rate rounded up or down.

    Of the documents alike in ``order``, those rounded up are evenly spaced by size.
    """
    whole = F.floor(F.col("rate") + 1e-4)
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    up = F.floor((F.col("number") + 1) * part + 0.5) - F.floor(F.col("number") * part + 0.5)
    return numbered(rated, *order, F.desc("size"), F.xxhash64("doc_id"), "doc_id").withColumn("copies", whole + up)


def correct(copied: DataFrame, column: str, targets: DataFrame, most: int = MOST) -> DataFrame:
    """Takes single documents once more or once less where a group still misses its target by more than ``NEAR``.

    One document of each size, to the next power of two, may make up for what is missing; the longest that fit are used.
    """
    sums = copied.groupBy(F.col(column).alias("of")).agg(F.sum(F.col("size") * F.col("copies")).alias("now"))
    missing = sums.join(targets, F.col("of").eqNullSafe(F.col("group"))).select(
        "of", (F.col("target") - F.col("now")).alias("missing")).where(F.abs("missing") > NEAR * F.col("target"))
    able = (F.col("size") > 0) & F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    sizes = copied.join(missing, F.col(column).eqNullSafe(F.col("of"))).where(able).groupBy(
        "of", "missing", F.floor(F.log2("size")).alias("magnitude")).agg(F.min(F.struct("number", "size")).alias("one"))
    used = F.expr("""aggregate(
        sort_array(collect_list(struct(one.size, one.number)), false),
        struct(abs(first(missing)) as left, cast(array() as array<bigint>) as numbers),
        (done, one) -> if(one.size <= done.left,
            struct(done.left - one.size as left, array_append(done.numbers, one.number) as numbers), done)).numbers""")
    changes = save(sizes.groupBy("of", "missing").agg(used.alias("numbers")).select(
        F.explode("numbers").alias("number"), F.signum("missing").cast("long").alias("change")))
    return copied.join(changes, "number", "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))).select(*copied.columns)


def mix(sizes: DataFrame, targets: dict[str, DataFrame], most: int = MOST) -> DataFrame:
    """``doc_id, size``, the columns of ``targets``, and the ``rate`` and ``copies`` of each document of ``sizes``.

    ``targets`` names columns of ``sizes`` and for each a table ``group, target`` of wanted words.  Null is a group like
    others.  Documents without words get copies too, which add nothing.  Repeated rows count each time.
    """
    columns = list(targets)
    sizes = sizes.select("doc_id", "size", *columns)
    rates = save(balanced_rates(save(sizes.groupBy(*columns).agg(F.sum("size").alias("size"))), targets, most).select(
        *[F.col(c).alias(f"of_{c}") for c in columns], "rate"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in columns]
    copied = round_to_copies(sizes.join(rates, same).select(*sizes.columns, "rate"), columns)
    for column, wanted in targets.items():
        copied = correct(copied, column, wanted, most)
    return copied.select(*sizes.columns, "rate", "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each, its sources weighted 5, 2, 1 in turn."""
    documents = read_table(spark, folder, "documents")
    sizes = save(documents.select("doc_id", F.col("source").alias("group"), count_words().alias("size")))
    targets = save(weighted_targets(sizes))
    mixed = mix(sizes, {"group": targets.select("group", "target")})
    return mixed.join(targets.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", F.col("group_size").alias("source_size"), "target", (F.col("size") * F.col("copies")).alias("taken"), "rate")
