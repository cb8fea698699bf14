"""Incremental loading: merge feed rows as they arrive.

Games are stored in blocks of neighbouring ids.  A merge keeps the new rows, then derives every block that
they touch again from all rows received for it, and overwrites those blocks alone.  What a block holds
thus depends only on the rows received, never on what it held before, so a merge can be stopped at any
point and repeated, and after the last one every table equals a season load over the whole feeds.

Before anything else changes, the store notes the blocks to derive.  The note goes once all of them are
done; a merge that finds one left over derives those blocks too.

Players without a roster row and season averages depend on games of many blocks.  They are put together from
totals per player and block, so no merge reads the box scores of other blocks.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from courtline.functions.numbers import round_ratio_decimal, zero_fill_int
from courtline.plans import ingest, season
from courtline.schemas import LOAD_FEEDS, TABLE_KEYS, TABLE_SCHEMAS
from courtline.sources.store import Store

GAME_FEEDS = ("game_list", "player_box", "team_box")
GAME_TABLES = ("games", "player_game_stats", "team_game_stats")
COMPARED_TABLES = ("teams", "players", *GAME_TABLES)
TOTALS = "player_block_totals"
AVERAGES = "player_season_averages"
PENDING = "blocks_to_derive"


def received(store: Store, kind: str, blocks: list[str] | None = None) -> DataFrame:
    return store.read(f"received_{kind}", blocks=blocks)


def has_lines(store: Store, blocks: list[str]) -> bool:
    """Whether player lines were ever received for these blocks; without any, no game of theirs has been loaded."""
    return not received(store, "player_box", blocks).isEmpty()


def touched_blocks(store: Store, batch: dict[str, DataFrame]) -> list[str]:
    """Blocks with games of the batch, or with games of teams that the batch lists for the first time."""
    rows = [batch[kind].select(F.col("GAME_ID").alias("game_id")) for kind in GAME_FEEDS if kind in batch]
    if "team_list" in batch:
        known = store.read("teams").select(F.col("team_id").alias("id"))
        new = batch["team_list"].join(known, "id", "left_anti").select(F.col("id").alias("TEAM_ID")).distinct()
        if not new.isEmpty():
            rows += [received(store, kind).join(new, "TEAM_ID", "left_semi").select(F.col("GAME_ID").alias("game_id"))
                     for kind in GAME_FEEDS]
    return store.blocks("games", reduce(DataFrame.unionByName, rows)) if rows else []


def create_tables(store: Store) -> None:
    season.create_schema(store)
    store.create_tables([TOTALS, *(f"received_{kind}" for kind in LOAD_FEEDS)])


def blocks_to_derive(store: Store, batch: dict[str, DataFrame]) -> list[str]:
    """The blocks that the batch touches and those that a stopped merge left over."""
    return sorted({*(store.marker(PENDING) or []), *touched_blocks(store, batch)})


def merge_batch(spark: SparkSession, store: Store, batch: dict[str, DataFrame]) -> list[str]:
    """Merges a batch of feed rows into the store; returns the blocks of games that were derived again."""
    create_tables(store)
    blocks = blocks_to_derive(store, batch)
    new = {}
    for kind, rows in batch.items():
        have = received(store, kind, blocks if kind in GAME_FEEDS else None).select("feed_seq")
        new[kind] = rows.join(have, "feed_seq", "left_anti").select(*rows.columns)
    merge_unseen(store, new, blocks)
    return blocks


def merge_unseen(store: Store, new: dict[str, DataFrame], blocks: list[str]) -> None:
    """Keeps rows that the store has not received before and derives the listed blocks, which must hold all their games.

    Copies within the rows stay: every table is derived from the first of equal rows.
    """
    store.set_marker(PENDING, blocks)
    for kind, rows in new.items():
        (store.append_to_blocks if kind in GAME_FEEDS else store.append)(f"received_{kind}", rows)
    derive(store, blocks)
    store.clear_marker(PENDING)


def derive(store: Store, blocks: list[str]) -> None:
    """Every table from the rows received, as far as the listed blocks of games matter."""
    store.insert_if_absent("teams", ingest.load_teams(received(store, "team_list")))
    teams = store.read("teams")
    game_list, player_box, team_box = (received(store, kind, blocks) for kind in GAME_FEEDS)
    store.replace_blocks(season.DECISIONS, ingest.decide_games(game_list, player_box, team_box, teams), blocks)
    played = has_lines(store, blocks)
    if played:
        decided = store.read(season.DECISIONS, blocks=blocks)
        loaded = ingest.loaded_game_ids(decided)
        store.replace_blocks("games", ingest.pair_games(decided), blocks)
        store.replace_blocks("team_game_stats", ingest.load_team_stats(team_box, loaded), blocks)
        kept = ingest.kept_player_box_rows(player_box, loaded).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.replace_blocks("player_game_stats", ingest.player_stats(kept), blocks)
            store.replace_blocks(TOTALS, block_totals(store, kept), blocks)
        finally:
            kept.unpersist()

    checked = ingest.roster_checks(received(store, "rosters"), teams)
    store.overwrite("rejected_roster_rows", ingest.rejected_roster_rows(checked))
    listed = ingest.load_rosters(checked)
    store.overwrite("players", listed.unionByName(unlisted_players(store.read(TOTALS), listed)))
    if played:
        # Only the seasons that games of these blocks are listed under can change.
        seasons = store.blocks(AVERAGES, game_list)
        of_season = store.block_of("season").isin(seasons)
        store.replace_blocks(AVERAGES, season_averages(store.read(TOTALS).where(of_season)), seasons)


def block_totals(store: Store, lines: DataFrame) -> DataFrame:
    """One row per block, player and season: the player's first line, and games and sums over the block's lines."""
    def total(stat: str):
        return F.sum(zero_fill_int(F.col(stat)).cast("bigint"))

    first = F.min_by(F.struct("feed_seq", "PLAYER_NAME", "TEAM_ID"), "feed_seq").alias("first")
    return lines.groupBy(store.block_of("game_id").alias("of"), F.col("PLAYER_ID").alias("player_id"), "season").agg(
        F.min("game_id").alias("game_id"), first, F.count(F.lit(1)).alias("games"),
        total("PTS").alias("points"), total("REB").alias("rebounds"), total("AST").alias("assists"),
    ).select("game_id", "player_id", "season", F.col("first.feed_seq").alias("first_seq"), F.col("first.PLAYER_NAME").alias("player_name"),
             F.col("first.TEAM_ID").alias("team_id"), "games", "points", "rebounds", "assists")


def unlisted_players(totals: DataFrame, listed: DataFrame) -> DataFrame:
    """Players of loaded games who are on no roster, with the name and team of their first line."""
    first = totals.groupBy("player_id").agg(F.min_by(F.struct("player_name", "team_id"), "first_seq").alias("first"))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["players"].fields[3:]]
    return first.join(listed, "player_id", "left_anti").select("player_id", "first.player_name", "first.team_id", *empty)


def season_averages(totals: DataFrame) -> DataFrame:
    """``player_season_averages`` rows from totals per block."""
    sums = totals.groupBy("player_id", "season").agg(*[F.sum(c).alias(c) for c in ("games", "points", "rebounds", "assists")])
    return sums.select(
        F.xxhash64("player_id", "season").alias("season_id"), "player_id", "season", F.col("games").cast("int").alias("games_played"),
        *[round_ratio_decimal(F.col(c), F.col("games"), 4, 12).alias(f"avg_{c}") for c in ("points", "rebounds", "assists")])


def batch_dates(feeds: dict[str, DataFrame]) -> list:
    """The UTC days of ``fetched_at`` present in the feeds, in order (one per calendar day)."""
    days = reduce(DataFrame.unionByName, [
        feeds[k].select(F.to_date("fetched_at").alias("day")) for k in LOAD_FEEDS]).distinct()
    return sorted(r["day"] for r in days.collect())


def day_batch(feeds: dict[str, DataFrame], first_day, last_day) -> dict[str, DataFrame]:
    """The feed rows fetched on the days from ``first_day`` to ``last_day``."""
    day = F.to_date("fetched_at")
    return {k: feeds[k].where((day >= F.lit(first_day)) & (day <= F.lit(last_day))) for k in LOAD_FEEDS}


def day_groups(days: list, merges: int | None) -> list[tuple]:
    """Consecutive days split into at most ``merges`` groups (None: one group per day).

    Merging several days at once equals merging them one by one, because a
    merge depends only on the rows received so far.
    """
    if not days:
        return []
    if not merges or merges >= len(days):
        return [(d, d) for d in days]
    size = -(-len(days) // merges)
    return [(days[i], days[min(i + size, len(days)) - 1]) for i in range(0, len(days), size)]


def replay_feeds(spark: SparkSession, store: Store, feeds: dict[str, DataFrame], merges: int | None = None,
                 after_merge=None) -> DataFrame:
    """Merge the feeds day by day (grouped into at most ``merges`` merges); returns the outcomes."""
    for first, last in day_groups(batch_dates(feeds), merges):
        merge_batch(spark, store, day_batch(feeds, first, last))
        if after_merge is not None:
            after_merge(store)
    return season.game_outcomes(store)


def merge_new_rows(spark: SparkSession, store: Store, feeds: dict[str, DataFrame]) -> DataFrame:
    """Merges the feed rows that the store has not received yet; returns what changed per table.

    One row for each table: the keys ``inserted``, ``updated`` (another value changed), ``deleted`` and ``unchanged``.
    A merge that finishes a stopped one reports what changed since the stop.
    """
    create_tables(store)
    # The numbers received are looked up in memory, so the much wider feed rows need no sorting.
    new = {kind: rows.join(received(store, kind).select("feed_seq").hint("shuffle_hash"), "feed_seq", "left_anti").select(*rows.columns)
           for kind, rows in feeds.items()}
    blocks = blocks_to_derive(store, new)
    # Other blocks cannot change, so only these are kept for comparison.
    parts = {name: blocks if name in GAME_TABLES else None for name in COMPARED_TABLES}
    before = f"_before/{uuid.uuid4().hex}"
    for name, part in parts.items():
        store.read(name, blocks=part).write.parquet(store.path(f"{before}/{name}"))
    merge_unseen(store, new, blocks)
    found = []
    for name, part in parts.items():
        old = spark.read.schema(TABLE_SCHEMAS[name]).parquet(store.path(f"{before}/{name}"))
        inserted, updated, deleted = _changes(TABLE_KEYS[name], old, store.read(name, blocks=part))
        found.append((name, inserted, updated, deleted, store.row_count(name) - inserted - updated))
    store.delete(before)
    return spark.createDataFrame(found, "table_name STRING, inserted BIGINT, updated BIGINT, deleted BIGINT, unchanged BIGINT")


def _changes(keys, old: DataFrame, new: DataFrame) -> tuple:
    """How many keys are only in the new rows, in both with other values, and only in the old rows."""
    values = F.struct(*[c for c in new.columns if c not in keys])
    old, new = (df.select(*keys, values.alias(side)) for df, side in ((old, "old"), (new, "new")))
    same = F.col("old").eqNullSafe(F.col("new"))
    return tuple(old.join(new, list(keys), "full").agg(
        F.count_if(F.col("old").isNull()), F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~same),
        F.count_if(F.col("new").isNull())).first())
