"""Questions that need the team a player played for in a game, which may not be the player's current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.numbers import zero_fill_int
from courtline.plans.ingest import kept_player_box_rows

#: Games a team must have played before its defence is rated.
LEAST_GAMES = 3


def team_lines(player_box: DataFrame, games: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each stored player line with its game and the team played for."""
    kept = kept_player_box_rows(player_box.select("game_id", "PLAYER_ID", "TEAM_ID", "MIN", "PTS", "feed_seq"), loaded)
    dated = games.select("game_id", "game_date", "home_team_id", "away_team_id").hint("shuffle_hash")
    return kept.join(dated, "game_id").select(
        "game_id", "game_date", "season", "home_team_id", "away_team_id", F.col("PLAYER_ID").alias("player_id"),
        F.col("TEAM_ID").alias("team_id"), zero_fill_int(F.col("PTS")).alias("points"))


def _sides(games: DataFrame) -> DataFrame:
    """Two rows per game: ``game_id, game_date, side, team_id, score, allowed``."""
    def side(name: str, other: str):
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_team_id").alias("team_id"),
                        F.col(f"{name}_score").alias("score"), F.col(f"{other}_score").alias("allowed"))
    return games.select("game_id", "game_date", F.inline(F.array(side("home", "away"), side("away", "home"))))


def reconcile_game_scores(games: DataFrame, team_stats: DataFrame, lines: DataFrame) -> DataFrame:
    """Each side's final score next to its team box score and the sum of its players' points."""
    team_box = team_stats.select("game_id", "team_id", F.col("points").alias("team_box_points"))
    players = lines.groupBy("game_id", "team_id").agg(F.sum(F.col("points").cast("bigint")).alias("player_points"))
    both = _sides(games).join(team_box, ["game_id", "team_id"], "left").join(players, ["game_id", "team_id"], "left")
    summed = F.coalesce("player_points", F.lit(0).cast("bigint"))
    agrees = (F.col("score") == F.col("team_box_points")) & (F.col("score") == summed)
    return both.select("game_id", "side", "team_id", "score", "team_box_points", summed.alias("player_points"),
                       F.coalesce(agrees, F.lit(False)).alias("agrees"))


def player_team_stints(lines: DataFrame) -> DataFrame:
    """Longest runs of consecutive games that a player played for one team, numbered per player.

    Runs are numbered within a player's week first.  A summary of one row per player and week then
    carries the numbers on, so that no task holds all games of a very active player.
    """
    weeks = lines.withColumn("_week", F.floor(F.unix_date("game_date") / 7))
    in_week = Window.partitionBy("player_id", "_week").orderBy("game_date", "game_id")
    before = F.lag(F.struct("team_id")).over(in_week)
    changed = (before.isNotNull() & ~before["team_id"].eqNullSafe(F.col("team_id"))).cast("int")
    numbered = weeks.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(in_week))

    place = F.struct("game_date", "game_id")
    ends = numbered.groupBy("player_id", "_week").agg(
        F.min_by(F.struct("team_id"), place).alias("_first"), F.max_by(F.struct("team_id"), place).alias("_last"),
        F.max("_run").alias("_changes"))
    by_week = Window.partitionBy("player_id").orderBy("_week")
    starts = ends.withColumn("_new", (~F.lag("_last").over(by_week).eqNullSafe(F.col("_first"))).cast("int"))
    carried = starts.select(
        F.col("player_id").alias("_player"), F.col("_week").alias("_in"),
        (F.sum(F.col("_new") + F.col("_changes")).over(by_week) - F.col("_changes")).alias("_carried"))
    return (
        numbered.join(carried, F.col("player_id").eqNullSafe(F.col("_player")) & (F.col("_week") == F.col("_in")))
        .groupBy("player_id", (F.col("_carried") + F.col("_run")).cast("int").alias("stint"))
        .agg(F.min("team_id").alias("team_id"), F.min("game_date").alias("first_game_date"),
             F.max("game_date").alias("last_game_date"), F.count(F.lit(1)).alias("games"),
             F.avg("points").alias("avg_points")))


def points_allowed(games: DataFrame, least_games: int = LEAST_GAMES) -> DataFrame:
    """Per team and date with a game, the mean points that it allowed in all games on earlier dates."""
    daily = _sides(games).groupBy("team_id", "game_date").agg(
        F.sum(F.col("allowed").cast("bigint")).alias("_sum"), F.count("allowed").alias("_n"))
    earlier = Window.partitionBy("team_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    total, count = F.sum("_sum").over(earlier), F.sum("_n").over(earlier)
    return daily.select("team_id", "game_date", F.when(count >= least_games, total / count).alias("allowed"))


def opponent_features(features: DataFrame, games: DataFrame, lines: DataFrame) -> DataFrame:
    """The feature rows with the opponent and the mean points that it allowed before the game's date."""
    played = lines.select("game_id", "player_id", F.col("team_id").alias("_team"))
    opponent = F.when(F.col("_team") == F.col("home_team_id"), F.col("away_team_id")).when(
        F.col("_team") == F.col("away_team_id"), F.col("home_team_id"))
    defence = points_allowed(games).select(
        F.col("team_id").alias("opponent_team_id"), "game_date", F.col("allowed").alias("opponent_points_allowed"))
    return (
        features.join(played, ["game_id", "player_id"], "left").withColumn("opponent_team_id", opponent)
        .join(defence, ["opponent_team_id", "game_date"], "left")
        .select(*features.columns, "opponent_team_id", "opponent_points_allowed"))
