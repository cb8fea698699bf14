"""Modelling input: the flat player-game extract and six leakage-free features.

Every feature of a row is computed from strictly earlier rows of the same
player id (the frames exclude the row itself), so a game's own points never
leak into its features; only the label looks at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.analytics import player_sequences
from courtline.schemas import FEATURES_SCHEMA, PLAYER_GAMES_SCHEMA
from courtline.sources.csv_io import read_csv, write_csv

MIN_HISTORY = 3


def build_player_games(joined: DataFrame) -> DataFrame:
    """One row per player and game with the game's sides and the player's current team."""
    return joined.select(*PLAYER_GAMES_SCHEMA.names)


def export_player_games(spark: SparkSession, player_games: DataFrame, path: str) -> DataFrame:
    """Write the extract, sorted, as CSV with a header and read it back with its fixed schema."""
    write_csv(player_games.orderBy("player_id", "game_date", "game_id"), path)
    return read_csv(spark, path, PLAYER_GAMES_SCHEMA)


def engineer_features(player_games: DataFrame, window: int = 10, min_history: int = MIN_HISTORY,
                      stats: DataFrame | None = None) -> DataFrame:
    """Add the six features and the over/under label; drop rows with short history."""
    seq = player_sequences(player_games, trail=window, prior=window, stats=stats)
    rolling = F.when(F.col("_prior_n_n") >= min_history, F.col("_prior_n_sum") / F.col("_prior_n_n"))
    season = F.when(F.col("_before_n") >= min_history, F.col("_before_sum") / F.col("_before_n"))
    days_rest = F.datediff(F.col("game_date"), F.col("_prev_date"))
    feats = seq.select(
        *PLAYER_GAMES_SCHEMA.names,
        rolling.cast("double").alias("rolling_10_avg"),
        season.cast("double").alias("season_avg_so_far"),
        F.when(F.col("home_team_id") == F.col("team_id"), 1).otherwise(0).alias("is_home"),
        days_rest.cast("int").alias("days_rest"),
    )
    feats = feats.select(
        "*",
        F.when(F.col("days_rest") == 1, 1).otherwise(0).alias("is_back_to_back"),
        (F.col("rolling_10_avg") - F.col("season_avg_so_far")).alias("hot_cold_diff"),
        F.when(F.col("points") > F.col("rolling_10_avg"), 1).otherwise(0).alias("target_over"),
    )
    kept = feats.where(
        F.col("rolling_10_avg").isNotNull() & F.col("season_avg_so_far").isNotNull() & F.col("days_rest").isNotNull()
    )
    return kept.select(*FEATURES_SCHEMA.names)


def feature_audit(player_games: DataFrame, features: DataFrame) -> DataFrame:
    """Rows before and after the history filter and the share of each label."""
    before = player_games.agg(F.count(F.lit(1))).scalar()
    after = features.agg(F.count(F.lit(1))).scalar()
    return features.groupBy("target_over").agg(F.count(F.lit(1)).alias("rows")).select(
        "target_over",
        "rows",
        (F.col("rows") / after).alias("share"),
        before.cast("bigint").alias("rows_before"),
        after.cast("bigint").alias("rows_after"),
    )


def features_csv_roundtrip(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Hand the features over as CSV (header, overwrite) and read them back with their schema."""
    write_csv(features, path)
    return read_csv(spark, path, FEATURES_SCHEMA)
