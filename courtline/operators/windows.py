"""Per-entity sequence statistics: trailing, prior and whole-history sums.

Each entity's rows (a player's games) are ordered by a total order, and every
row gets integer sums and counts over the frames the analytics need:

* ``_trail_*``   this row and up to ``trail - 1`` rows before it
* ``_prior_n_*`` up to ``prior`` rows before it (the row itself excluded)
* ``_before_*``  all rows before it
* ``_total_*``   all rows of the entity
* ``_prev_date`` the previous row's date, ``_is_last`` whether it is the last row

Sums and counts (not means) are returned so callers can round exactly.

A plain window partitions by the entity, which puts each entity in one task.
That is right for ordinary entities but not for a hot one (the guest player
id holds about a tenth of all box rows).  Entities with more rows than
``spark.courtline.window.hotEntityRows`` are therefore cut into chunks of
``spark.courtline.window.chunkDays`` days; each chunk computes its frames locally,
and a small per-chunk summary (running totals and the last few rows of the
chunks before it) carries the frames across chunk boundaries.  A row's chunk
follows from its date alone, so the result is identical to the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_ROWS_CONF = "spark.courtline.window.hotEntityRows"
CHUNK_DAYS_CONF = "spark.courtline.window.chunkDays"
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_CHUNK_DAYS = 7
# Hot-entity ids are broadcast to split the input; their number is at most
# total rows / hot threshold, and above this bound a shuffle join is used.
MAX_BROADCAST_HOT_IDS = 1_000_000

OUTPUTS = (
    "_trail_sum", "_trail_n", "_prior_n_sum", "_prior_n_n", "_before_sum", "_before_n",
    "_total_sum", "_total_n", "_rows", "_prev_date", "_is_last",
)

_UNB_P = Window.unboundedPreceding
_UNB_F = Window.unboundedFollowing


def _frames(w, value: Column, date: Column, trail: int, prior: int) -> list[Column]:
    full = w.rowsBetween(_UNB_P, _UNB_F)
    v = value.cast("bigint")
    return [
        F.coalesce(F.sum(v).over(w.rowsBetween(-(trail - 1), 0)), F.lit(0)).alias("_trail_sum"),
        F.count(v).over(w.rowsBetween(-(trail - 1), 0)).alias("_trail_n"),
        F.coalesce(F.sum(v).over(w.rowsBetween(-prior, -1)), F.lit(0)).alias("_prior_n_sum"),
        F.count(v).over(w.rowsBetween(-prior, -1)).alias("_prior_n_n"),
        F.coalesce(F.sum(v).over(w.rowsBetween(_UNB_P, -1)), F.lit(0)).alias("_before_sum"),
        F.count(v).over(w.rowsBetween(_UNB_P, -1)).alias("_before_n"),
        F.coalesce(F.sum(v).over(full), F.lit(0)).alias("_total_sum"),
        F.count(v).over(full).alias("_total_n"),
        F.count(F.lit(1)).over(full).alias("_rows"),
        F.lag(date).over(w).alias("_prev_date"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    ]


def plain_sequence_stats(df: DataFrame, entity: str, order, value: str, date: str,
                         trail: int = 10, prior: int = 10) -> DataFrame:
    """The frames as ordinary windows partitioned by the entity."""
    w = Window.partitionBy(entity).orderBy(*order)
    return df.select("*", *_frames(w, F.col(value), F.col(date), trail, prior))


def _last(arr: Column, k: Column) -> Column:
    """The last ``k`` elements of ``arr`` (all of it if shorter, none if k <= 0)."""
    take = F.least(k, F.size(arr))
    return F.when(take > 0, F.slice(arr, -take, take)).otherwise(F.slice(arr, 1, 0))


def _halo_sum(halo: Column) -> Column:
    return F.aggregate(halo, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x["v"], F.lit(0)).cast("bigint"))


def _halo_count(halo: Column) -> Column:
    return F.size(F.filter(halo, lambda x: x["v"].isNotNull()))


def chunked_sequence_stats(df: DataFrame, entity: str, order, value: str, date: str,
                           chunk_days: int, trail: int = 10, prior: int = 10) -> DataFrame:
    """The same frames computed over chunks of days; ``date`` must be the first column of ``order``."""
    keep = max(trail - 1, prior, 1)
    # Rows without a date sort first.
    day = F.floor(F.unix_date(F.col(date)) / chunk_days).cast("int")
    ranged = df.withColumn("_chunk", F.coalesce(day, F.lit(-(1 << 31)).cast("int")))
    wl = Window.partitionBy(entity, "_chunk").orderBy(*order)
    full = wl.rowsBetween(_UNB_P, _UNB_F)
    v = F.col(value).cast("bigint")
    local = ranged.select(
        "*",
        F.row_number().over(wl).alias("_pos"),
        F.count(F.lit(1)).over(full).alias("_chunk_rows"),
        F.coalesce(F.sum(v).over(full), F.lit(0)).alias("_chunk_sum"),
        F.count(v).over(full).alias("_chunk_n"),
        *_frames(wl, F.col(value), F.col(date), trail, prior),
    )
    tails = local.where(F.col("_pos") > F.col("_chunk_rows") - keep).groupBy(entity, "_chunk").agg(
        F.first("_chunk_sum").alias("_chunk_sum"),
        F.first("_chunk_n").alias("_chunk_n"),
        F.first("_chunk_rows").alias("_chunk_rows"),
        F.sort_array(F.collect_list(F.struct(F.col("_pos"), v.alias("v"), F.col(date).alias("d")))).alias("_tail"),
    )
    ws = Window.partitionBy(entity).orderBy("_chunk")
    ws_full = ws.rowsBetween(_UNB_P, _UNB_F)
    ws_before = ws.rowsBetween(_UNB_P, -1)
    tail_rows = F.transform("_tail", lambda t: F.struct(t["v"].alias("v"), t["d"].alias("d")))
    summary = tails.select(
        entity, "_chunk",
        F.coalesce(F.sum("_chunk_sum").over(ws_before), F.lit(0)).alias("_carry_sum"),
        F.coalesce(F.sum("_chunk_n").over(ws_before), F.lit(0)).alias("_carry_n"),
        F.sum("_chunk_sum").over(ws_full).alias("_ent_sum"),
        F.sum("_chunk_n").over(ws_full).alias("_ent_n"),
        F.sum("_chunk_rows").over(ws_full).alias("_ent_rows"),
        (F.col("_chunk") == F.max("_chunk").over(ws_full)).alias("_last_chunk"),
        # Every chunk holds at least one row, so the previous `keep` chunks hold
        # at least `keep` rows when that many exist.
        _last(F.flatten(F.collect_list(tail_rows).over(ws.rowsBetween(-keep, -1))), F.lit(keep)).alias("_halo"),
    )
    pos = F.col("_pos")
    halo = F.col("_halo")
    trail_extra = _last(halo, F.lit(trail) - F.least(pos, F.lit(trail)))
    prior_extra = _last(halo, F.lit(prior) - F.least(pos - 1, F.lit(prior)))
    rows = local.join(summary, [entity, "_chunk"])
    return rows.select(
        *[c for c in df.columns],
        (F.col("_trail_sum") + _halo_sum(trail_extra)).alias("_trail_sum"),
        (F.col("_trail_n") + _halo_count(trail_extra)).alias("_trail_n"),
        (F.col("_prior_n_sum") + _halo_sum(prior_extra)).alias("_prior_n_sum"),
        (F.col("_prior_n_n") + _halo_count(prior_extra)).alias("_prior_n_n"),
        (F.col("_before_sum") + F.col("_carry_sum")).alias("_before_sum"),
        (F.col("_before_n") + F.col("_carry_n")).alias("_before_n"),
        F.col("_ent_sum").alias("_total_sum"),
        F.col("_ent_n").alias("_total_n"),
        F.col("_ent_rows").alias("_rows"),
        F.when(pos == 1, F.element_at(F.when(F.size(halo) > 0, halo), -1)["d"])
        .otherwise(F.col("_prev_date")).alias("_prev_date"),
        (F.col("_last_chunk") & (pos == F.col("_chunk_rows"))).alias("_is_last"),
    )


def sequence_stats(df: DataFrame, entity: str, order, value: str, date: str,
                   trail: int = 10, prior: int = 10, counted: DataFrame | None = None) -> DataFrame:
    """Frame sums per row; hot entities are split across tasks (see module doc).

    Hot entities are found by counting ``counted`` (by default ``df`` itself): a table with at least
    as many rows per entity that is cheaper to read, such as the largest table of a join.
    """
    spark = df.sparkSession
    hot_rows = int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    chunk_days = int(spark.conf.get(CHUNK_DAYS_CONF, str(DEFAULT_CHUNK_DAYS)))
    counts = (df if counted is None else counted).groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > hot_rows)
    ids = hot.count()
    if not ids:
        return plain_sequence_stats(df, entity, order, value, date, trail, prior)
    hot_ids = hot.select(entity)
    if ids <= MAX_BROADCAST_HOT_IDS:
        hot_ids = F.broadcast(hot_ids)
    cold = plain_sequence_stats(df.join(hot_ids, entity, "left_anti"), entity, order, value, date, trail, prior)
    warm = chunked_sequence_stats(df.join(hot_ids, entity, "left_semi"), entity, order, value, date,
                                  chunk_days, trail, prior)
    return cold.unionByName(warm)
