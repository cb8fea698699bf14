"""Approximate distinct counts for audit dashboards over very large feeds.

``approx_count_distinct`` is a HyperLogLog++ sketch: fixed-size state per
group, merged map-side, so a season with billions of rows costs a few KB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_SD = 0.01


def approx_games_found(game_list: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct game ids (exact text) per season of the game list."""
    return game_list.groupBy("season").agg(
        F.approx_count_distinct("GAME_ID", rsd).cast("double").alias("games_estimate"))


def approx_active_players(stats: DataFrame, decisions: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct players with stat rows per season and league of their games."""
    games = decisions.where(F.col("status") == "loaded").select("game_id", "season", "league_id")
    return stats.select("game_id", "player_id").join(games, "game_id").groupBy("season", "league_id").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players_estimate"))
