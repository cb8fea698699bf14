"""Per-player views: the name picker, the form chart, form status and game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_month_name_date
from courtline.functions.numbers import mean
from courtline.operators.selection import first_by_seq
from courtline.plans.analytics import ORDER, player_sequences

HOT, COLD, NORMAL = "HOT", "COLD", "NORMAL"


def player_list(players: DataFrame) -> DataFrame:
    """Distinct player names, sorted (players without games included)."""
    return players.select("player_name").where(F.col("player_name").isNotNull()).distinct().orderBy("player_name")


def player_timeline(joined: DataFrame, name: str | None = None, n: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """Every game with its trailing n-game and season means, per player id.

    The name filter runs before the windows: all rows of a player id carry
    the same name, so filtering first changes no mean and lets the filter
    reach the scan of the players table.
    """
    rows = joined if name is None else joined.where(F.col("player_name") == F.lit(name))
    seq = player_sequences(rows, trail=n, stats=stats)
    return seq.select(
        "player_id", "game_id", "player_name", "game_date", "points", "rebounds", "assists",
        mean(F.col("_trail_sum"), F.col("_trail_n")).alias("rolling_10_avg"),
        mean(F.col("_total_sum"), F.col("_total_n")).alias("season_avg"),
    ).orderBy("player_id", *ORDER)


def player_form_summary(joined: DataFrame, players: DataFrame, n: int = 10,
                        band: int = 2) -> DataFrame:
    """Each player's current form from their own latest game.

    Two aggregates, both skew-safe: season totals are a partial aggregate per
    player, and the last n games come from a rank-limited window, which Spark
    trims to n rows per player on the map side before the shuffle.
    """
    totals = joined.groupBy("player_id").agg(
        F.sum(F.col("points").cast("bigint")).alias("_sum"),
        F.count("points").alias("_n"),
        F.count(F.lit(1)).alias("games_played"),
    )
    latest_first = Window.partitionBy("player_id").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    last_n = (
        joined.select("player_id", "game_date", "game_id", "points")
        .withColumn("_rn", F.row_number().over(latest_first))
        .where(F.col("_rn") <= n)
        .groupBy("player_id")
        .agg(F.sum(F.col("points").cast("bigint")).alias("_last_sum"), F.count("points").alias("_last_n"))
    )
    form = totals.join(last_n, "player_id").join(players.select("player_id", "player_name"), "player_id")
    season_avg = mean(F.col("_sum"), F.col("_n"))
    last_avg = mean(F.col("_last_sum"), F.col("_last_n"))
    diff = last_avg - season_avg
    # Compared as whole numbers, so that a gap of exactly the band is neither hot nor cold.
    exact = "decimal(38,0)"
    gap = F.col("_last_sum").cast(exact) * F.col("_n") - F.col("_sum").cast(exact) * F.col("_last_n")
    edge = band * F.col("_last_n").cast(exact) * F.col("_n")
    status = F.when(gap > edge, F.lit(HOT)).when(gap < -edge, F.lit(COLD)).otherwise(F.lit(NORMAL))
    return form.select(
        "player_id", "player_name",
        season_avg.alias("season_avg"), last_avg.alias("last_10_avg"), diff.alias("diff"),
        F.col("games_played").cast("bigint"), status.alias("status"),
    )


def player_game_log(joined: DataFrame, name: str | None = None) -> DataFrame:
    """Box-score lines of the players with exactly this name (all players if None), newest first."""
    rows = joined if name is None else joined.where(F.col("player_name") == F.lit(name))
    return rows.select("player_id", "game_id", "game_date", "points", "rebounds", "assists").orderBy(
        F.col("game_date").desc(), F.col("game_id").desc(), "player_id")


def find_player_games(directory: DataFrame, log: DataFrame, pattern: str | None = None,
                      season: str = "2023-24", n: int = 5) -> DataFrame:
    """The n latest game-log rows of the lowest-id directory player matching ``pattern``.

    The pattern is a case-insensitive regular expression searched anywhere in
    the full name; None matches every name.
    """
    matches = directory if pattern is None else directory.where(F.col("full_name").rlike(f"(?iu){pattern}"))
    chosen = matches.agg(F.min("id").alias("player_id")).where(F.col("player_id").isNotNull())
    rows = log.where(F.col("season") == F.lit(season)).join(chosen, "player_id", "left_semi")
    first = first_by_seq(rows, ["player_id", "Game_ID"], ["GAME_DATE", "MATCHUP", "PTS", "REB", "AST"])
    games = first.select(
        "player_id",
        F.col("Game_ID").alias("game_id"),
        parse_month_name_date(F.col("GAME_DATE")).alias("game_date"),
        F.col("MATCHUP").alias("matchup"),
        F.col("PTS").alias("points"),
        F.col("REB").alias("rebounds"),
        F.col("AST").alias("assists"),
    )
    return games.orderBy(F.col("game_date").desc_nulls_last(), F.col("game_id").desc()).limit(n)
