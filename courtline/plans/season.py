"""The season load: landed feeds to stored tables, each bad game rejected whole.

Order: create missing tables, teams, rosters (bad rows quarantined), then one
decision per game, then games, stub players, player and team box scores, the
constraint check and the audit.  Every insert skips keys already stored and
every derived row is a pure function of the feeds, so a load that stopped at
any point is finished by running it again, and a second run changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import ingest
from courtline.plans.quality import check_constraints
from courtline.schemas import CORE_TABLES, LOAD_FEEDS, TABLE_SCHEMAS
from courtline.sources.feeds import feed_path, read_feeds
from courtline.sources.store import Store, block_digits, path_fingerprint, store_for_feeds

DECISIONS = "game_decisions"
BOOKKEEPING = (DECISIONS, "rejected_roster_rows", "load_audit")


def create_schema(store: Store) -> list[str]:
    """Create every missing table (empty, with its schema); returns the names created."""
    return store.create_tables(list(CORE_TABLES) + list(BOOKKEEPING))


def decisions(store: Store) -> DataFrame:
    return store.read(DECISIONS)


def game_outcomes(store: Store) -> DataFrame:
    """The load's outcome for every game found: ``game_id, status, reason``."""
    return ingest.game_outcomes(decisions(store))


def league_season(feeds: dict[str, DataFrame], season: str, league_id: str) -> dict[str, DataFrame]:
    """The feed rows of one season of one league: its teams, their rosters, its games and their box scores.

    A league plays a few thousand games in a season, so their ids are sent to all tasks and the other box scores never shuffled.
    """
    teams = feeds["team_list"].where(F.col("league_id") == league_id)
    games = feeds["game_list"].where((F.col("league_id") == league_id) & (F.col("season") == season))
    game_ids = F.broadcast(games.select(F.col("GAME_ID").alias("game_id")).distinct())
    return {
        "team_list": teams,
        "rosters": feeds["rosters"].where(F.col("season") == season).join(
            teams.select(F.col("id").alias("team_id")).distinct(), "team_id", "left_semi").select(*feeds["rosters"].columns),
        "game_list": games,
        "player_box": feeds["player_box"].join(game_ids, "game_id", "left_semi"),
        "team_box": feeds["team_box"].join(game_ids, "game_id", "left_semi"),
    }


def _count_rows(table: str, status: str, n) -> DataFrame:
    return n.select(F.lit(table).alias("table_name"), F.lit(status).alias("status"), F.col("rows").cast("bigint"))


def season_load(spark: SparkSession, feeds: dict[str, DataFrame], store: Store) -> DataFrame:
    """Load the feeds into the store; returns this run's audit (and writes it).

    'inserted' counts are rows this run added, so a repeated run reports none.
    """
    create_schema(store)
    inserted = {}
    inserted["teams"] = store.insert_if_absent("teams", ingest.load_teams(feeds["team_list"]))
    teams = store.read("teams")

    checked = ingest.roster_checks(feeds["rosters"], teams)
    store.insert_if_absent("rejected_roster_rows", ingest.rejected_roster_rows(checked))
    roster_players = ingest.load_rosters(checked)
    inserted["players"] = store.insert_if_absent("players", roster_players)

    # One decision per game, materialised so every later step reads it, not its lineage.
    store.overwrite(DECISIONS, ingest.decide_games(
        feeds["game_list"], feeds["player_box"], feeds["team_box"], teams))
    decided = decisions(store)
    loaded = ingest.loaded_game_ids(decided)

    inserted["games"] = store.insert_if_absent("games", ingest.pair_games(decided))
    stubs = ingest.backfill_players(feeds["player_box"], loaded, store.read("players"))
    inserted["players"] += store.insert_if_absent("players", stubs)
    inserted["player_game_stats"] = store.insert_if_absent(
        "player_game_stats", ingest.load_player_stats(feeds["player_box"], loaded))
    inserted["team_game_stats"] = store.insert_if_absent(
        "team_game_stats", ingest.load_team_stats(feeds["team_box"], loaded))

    store.overwrite("constraint_violations", check_constraints(stored_tables(store, CORE_TABLES[:5])))
    audit = load_audit(spark, feeds, store, inserted)
    store.overwrite("load_audit", audit)
    return store.read("load_audit")


def load_audit(spark: SparkSession, feeds: dict[str, DataFrame], store: Store, inserted: dict) -> DataFrame:
    """Outcome counts: games by status, feed rows processed, roster rows quarantined, inserts."""
    parts = [
        decisions(store).groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("games").alias("table_name"), "status", F.col("rows").cast("bigint")),
        _count_rows("team_list", "processed",
                    feeds["team_list"].agg(F.count_distinct("feed_seq").alias("rows"))),
        _count_rows("rosters", "processed",
                    feeds["rosters"].agg(F.count_distinct("feed_seq").alias("rows"))),
        _count_rows("rosters", "quarantined",
                    store.read("rejected_roster_rows").agg(F.count(F.lit(1)).alias("rows"))),
    ]
    ins = spark.createDataFrame(
        [(t, "inserted", int(n)) for t, n in inserted.items()], TABLE_SCHEMAS["load_audit"])
    audit = reduce(DataFrame.unionByName, parts).unionByName(ins)
    return audit.where(F.col("rows") > 0)


def stored_tables(store: Store, names=CORE_TABLES) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in names}


# --- the store built from one feed folder ------------------------------------

LOADED_MARKER = "season_loaded"
# Bumped whenever the stored layout changes, so an older store is never reused;
# the size of its blocks is part of the layout.
STORE_LAYOUT = "layout8"
BUILD_AUDIT = "build_audit"


def _fingerprint(spark: SparkSession, feed_dir: str) -> dict:
    return path_fingerprint(spark, [feed_path(feed_dir, kind) for kind in LOAD_FEEDS])


def feed_store(spark: SparkSession, feed_dir: str) -> Store:
    """The store dedicated to the current contents of ``feed_dir``."""
    import hashlib
    import json

    fp = hashlib.sha1(json.dumps(_fingerprint(spark, feed_dir), sort_keys=True).encode()).hexdigest()[:12]
    base = store_for_feeds(spark, feed_dir)
    return Store(spark, f"{base.root}/{STORE_LAYOUT}-{block_digits(spark)}-{fp}")


def finish_load(spark: SparkSession, feed_dir: str, store: Store) -> DataFrame:
    """Run (or finish) the season load into ``store`` and record the build audit.

    Every row in a dedicated store came from these feeds, so the build audit's
    'inserted' counts are the table sizes, whichever runs did the inserting.
    """
    feeds = read_feeds(spark, feed_dir, LOAD_FEEDS)
    run_audit = season_load(spark, feeds, store)
    sizes = spark.createDataFrame(
        [(t, "inserted", store.row_count(t))
         for t in ("teams", "players", "player_game_stats", "team_game_stats")],
        TABLE_SCHEMAS["load_audit"],
    )
    build = run_audit.where(F.col("status") != "inserted").unionByName(sizes).where(F.col("rows") > 0)
    store.overwrite(BUILD_AUDIT, build)
    store.set_marker(LOADED_MARKER, {"feed_dir": feed_dir})
    return store.read(BUILD_AUDIT, schema=TABLE_SCHEMAS["load_audit"])


def ensure_loaded(spark: SparkSession, feed_dir: str) -> Store:
    """The loaded store for ``feed_dir``, running the season load once if needed."""
    store = feed_store(spark, feed_dir)
    if store.marker(LOADED_MARKER) is None:
        finish_load(spark, feed_dir, store)
    return store


def build_audit(store: Store) -> DataFrame:
    return store.read(BUILD_AUDIT, schema=TABLE_SCHEMAS["load_audit"])


def constraint_report(store: Store) -> DataFrame:
    return check_constraints(stored_tables(store, CORE_TABLES[:5]))
