"""Structured Streaming ingest of the game feeds.

The game list and the player and team box scores are read as file streams
(new files in a landing folder are new rows).  Each micro-batch is merged into
the store by :func:`courtline.plans.incremental.merge_batch`, which re-decides
every game the batch touches over all rows received so far, so rows of a game
are held back until the game can be decided and a game later found bad
leaves no rows behind.  ``foreachBatch`` plus the query's checkpoint make the
stream restartable: a batch that was being merged when the query stopped is
merged again on restart, and merging is idempotent, so no row is written
twice.  After each merge, the maintained views (hot-players board, player
form, features) are refreshed for the players of those games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from courtline.plans import analytics, features, incremental, profiles
from courtline.schemas import FEATURES_SCHEMA, FEED_SCHEMAS
from courtline.sources.store import Store

# Player lines come last: until then games lack a box score, so the large tables are derived once.
STREAM_FEEDS = ("game_list", "team_box", "player_box")
BOARD = "hot_cold_board"
FORM = "player_form"
FEATURES = "player_features"
BOARD_SCHEMA = ("rank INT, player_name STRING, game_date DATE, points INT, rolling_10_avg DOUBLE, "
                "season_avg DOUBLE, diff_from_season_avg DOUBLE")
FORM_SCHEMA = ("player_id BIGINT, player_name STRING, season_avg DOUBLE, last_10_avg DOUBLE, diff DOUBLE, "
               "games_played BIGINT, status STRING")


def source_path(spark: SparkSession, path: str) -> str:
    """A stream source path: a landing folder as is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _joined(store: Store) -> DataFrame:
    return analytics.star_join(store.read("player_game_stats"), store.read("players"), store.read("games"))


def refresh_views(store: Store, blocks: list[str]) -> None:
    """Recompute the maintained views after a merge that derived these blocks of games again.

    The board is global (its latest date moves), so it is recomputed whole; it
    keeps only ten rows.  Form and feature rows are stored in blocks of players, and only blocks with
    players of those games are written again.  The joined lines of these players serve both.
    """
    if not incremental.has_lines(store, blocks):
        for name in (BOARD, FORM, FEATURES):
            store.create_table(name)
        return
    joined = _joined(store)
    store.overwrite(BOARD, analytics.hot_cold_players(
        joined, stats=store.read("player_game_stats"), games=store.read("games")))

    players = incremental.received(store, "player_box", blocks).select(F.col("PLAYER_ID").alias("player_id"))
    changed = store.blocks(FORM, players)
    of_block = store.block_of("player_id").isin(changed)
    affected = features.build_player_games(joined.where(of_block)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.replace_blocks(FORM, profiles.player_form_summary(affected, store.read("players").where(of_block)), changed)
        store.replace_blocks(FEATURES, features.engineer_features(affected), changed)
    finally:
        affected.unpersist()


def run_streams(spark: SparkSession, store: Store, paths: dict[str, str], checkpoint_root: str,
                on_batch=None, max_files_per_trigger: int | None = None) -> None:
    """Stream each game feed to completion (available-now trigger), merging every micro-batch.

    Teams and roster players must be loaded first (see :func:`load_dimensions`).
    """
    for kind in STREAM_FEEDS:
        reader = spark.readStream.schema(FEED_SCHEMAS[kind])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_path(spark, paths[kind]))

        def merge(batch: DataFrame, batch_id: int, kind=kind) -> None:
            refresh_views(store, incremental.merge_batch(spark, store, {kind: batch}))
            if on_batch is not None:
                on_batch(kind, batch_id)

        query = (
            stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{checkpoint_root}/{kind}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def load_dimensions(spark: SparkSession, store: Store, team_list: DataFrame, rosters: DataFrame) -> None:
    """Teams and roster players, loaded before the game streams start."""
    incremental.merge_batch(spark, store, {"team_list": team_list, "rosters": rosters})


def board(store: Store) -> DataFrame:
    return store.read(BOARD, schema=BOARD_SCHEMA)


def form(store: Store) -> DataFrame:
    return store.read(FORM, schema=FORM_SCHEMA)


def feature_rows(store: Store) -> DataFrame:
    return store.read(FEATURES, schema=FEATURES_SCHEMA)
