"""Scoring analytics over the star join: form, home/away splits and rest.

Grouping by player name merges namesakes on purpose (that is how the
questions are asked); windows use the player id.  All averages of integer
points are carried as integer sums and counts and rounded exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.numbers import mean, round_mean_1, round_ratio_1, round_ratio_decimal
from courtline.operators.topk import top_k
from courtline.operators.windows import sequence_stats

ORDER = ("game_date", "game_id")


def star_join(stats: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Stat rows with the player's name and current team and the game's date and sides.

    Games grow with the stat rows, so both are dealt out by game: as Parquet, a million games look small enough to be
    sent to every machine.
    """
    return (
        stats.select("game_id", "player_id", "minutes_played", "points", "rebounds", "assists")
        .join(players.select("player_id", "player_name", "team_id"), "player_id")
        .join(games.select("game_id", "game_date", "season", "home_team_id", "away_team_id").hint("shuffle_hash"), "game_id")
        .select("game_id", "player_id", "player_name", "team_id", "game_date", "season",
                "home_team_id", "away_team_id", "minutes_played", "points", "rebounds", "assists")
    )


def player_sequences(joined: DataFrame, trail: int = 10, prior: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """Frame sums per player id, rows ordered by date then game id.

    ``stats`` (here and below) is the table of stat rows, which finds very active players without the join.
    """
    return sequence_stats(joined, "player_id", list(ORDER), "points", "game_date", trail, prior, stats)


def hot_cold_players(joined: DataFrame, n: int = 10, k: int = 10, stats: DataFrame | None = None,
                     games: DataFrame | None = None) -> DataFrame:
    """Trailing n-game mean against the season mean, for rows on the latest date.

    The date and who played on it come from ``stats`` and ``games`` if given, so the join is made once.
    """
    dated = joined if games is None else stats.select("game_id", "player_id").join(
        games.select("game_id", "game_date").hint("shuffle_hash"), "game_id")
    latest = dated.agg(F.max("game_date")).first()[0]
    on_latest = dated.where(F.col("game_date") == latest).select("player_id").distinct()
    seq = player_sequences(joined.join(on_latest, "player_id", "left_semi"), trail=n, stats=stats)
    rows = seq.where(F.col("game_date") == latest)
    diff = round_ratio_1(
        F.col("_trail_sum").cast("decimal(38,0)") * F.col("_total_n")
        - F.col("_total_sum").cast("decimal(38,0)") * F.col("_trail_n"),
        F.col("_trail_n").cast("decimal(38,0)") * F.col("_total_n"),
    )
    scored = rows.select(
        "player_name", "player_id", "game_id", "game_date", "points",
        round_mean_1(F.col("_trail_sum"), F.col("_trail_n")).alias("rolling_10_avg"),
        round_mean_1(F.col("_total_sum"), F.col("_total_n")).alias("season_avg"),
        diff.alias("diff_from_season_avg"),
    )
    order = [F.col("diff_from_season_avg").desc_nulls_first(), F.col("player_name").asc(),
             F.col("player_id").asc(), F.col("game_id").asc()]
    return top_k(scored, order, k).select(
        "rank", "player_name", "game_date", "points", "rolling_10_avg", "season_avg", "diff_from_season_avg")


def _home_away_groups(joined: DataFrame) -> DataFrame:
    home = F.col("home_team_id") == F.col("team_id")
    away = F.col("away_team_id") == F.col("team_id")
    return joined.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.sum(F.when(home, F.col("points").cast("bigint"))).alias("_home_sum"),
        F.count_if(F.coalesce(home, F.lit(False))).alias("home_games"),
        F.sum(F.when(away, F.col("points").cast("bigint"))).alias("_away_sum"),
        F.count_if(F.coalesce(away, F.lit(False))).alias("away_games"),
    )


def _diff_of_means(s1: str, n1: str, s2: str, n2: str):
    """Unrounded difference of two integer means as an exact ratio cast to double."""
    num = F.col(s1).cast("decimal(38,0)") * F.col(n2) - F.col(s2).cast("decimal(38,0)") * F.col(n1)
    den = F.col(n1).cast("decimal(38,0)") * F.col(n2)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def home_away_all_players(joined: DataFrame) -> DataFrame:
    """Home and away scoring for every player name."""
    g = _home_away_groups(joined)
    return g.select(
        "player_name", "total_games",
        round_mean_1(F.col("_home_sum"), F.col("home_games")).alias("avg_points_home"),
        round_mean_1(F.col("_away_sum"), F.col("away_games")).alias("avg_points_away"),
        "home_games", "away_games",
        (mean(F.col("_home_sum"), F.col("home_games")) - mean(F.col("_away_sum"), F.col("away_games")))
        .alias("home_away_diff"),
    )


def home_away_splits(joined: DataFrame, min_games: int = 50, k: int = 10) -> DataFrame:
    """Names with at least ``min_games`` rows, most home-favoured first."""
    g = _home_away_groups(joined).where(F.col("total_games") >= min_games)
    g = g.withColumn("_diff", _diff_of_means("_home_sum", "home_games", "_away_sum", "away_games"))
    g = g.select(
        "player_name", "total_games",
        round_mean_1(F.col("_home_sum"), F.col("home_games")).alias("avg_points_home"),
        round_mean_1(F.col("_away_sum"), F.col("away_games")).alias("avg_points_away"),
        "home_games", "away_games", "_diff",
    )
    order = [F.col("_diff").desc_nulls_first(), F.col("player_name").asc()]
    return top_k(g, order, k).select(
        "rank", "player_name", "total_games", "avg_points_home", "avg_points_away", "home_games", "away_games")


def _rest_groups(joined: DataFrame, stats: DataFrame | None) -> DataFrame:
    seq = player_sequences(joined, stats=stats)
    gap = F.datediff(F.col("game_date"), F.col("_prev_date"))
    b2b = F.coalesce(gap == 1, F.lit(False))
    rested = F.coalesce(gap > 1, F.lit(False))
    pts = F.col("points").cast("bigint")
    return seq.groupBy("player_name").agg(
        F.count_if(b2b).alias("back_to_back_games"),
        F.sum(F.when(b2b, pts)).alias("_b2b_sum"),
        F.count_if(rested).alias("rested_games"),
        F.sum(F.when(rested, pts)).alias("_rest_sum"),
    )


def rest_split_all_players(joined: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Back-to-back and rested scoring for every player name."""
    g = _rest_groups(joined, stats)
    return g.select(
        "player_name", "back_to_back_games", "rested_games",
        round_mean_1(F.col("_b2b_sum"), F.col("back_to_back_games")).alias("avg_points_back_to_back"),
        round_mean_1(F.col("_rest_sum"), F.col("rested_games")).alias("avg_points_with_rest"),
        (mean(F.col("_b2b_sum"), F.col("back_to_back_games")) - mean(F.col("_rest_sum"), F.col("rested_games")))
        .alias("rest_diff"),
    )


def rest_days_effect(joined: DataFrame, min_b2b: int = 10, k: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """Names with at least ``min_b2b`` back-to-backs whose scoring drops most on them."""
    g = _rest_groups(joined, stats).where(F.col("back_to_back_games") >= min_b2b)
    g = g.withColumn("_diff", _diff_of_means("_b2b_sum", "back_to_back_games", "_rest_sum", "rested_games"))
    g = g.select(
        "player_name", "back_to_back_games",
        round_mean_1(F.col("_b2b_sum"), F.col("back_to_back_games")).alias("avg_points_back_to_back"),
        round_mean_1(F.col("_rest_sum"), F.col("rested_games")).alias("avg_points_with_rest"),
        "_diff",
    )
    order = [F.col("_diff").asc_nulls_last(), F.col("player_name").asc()]
    return top_k(g, order, k).select(
        "rank", "player_name", "back_to_back_games", "avg_points_back_to_back", "avg_points_with_rest")


def traded_players(kept_box_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Players with box rows for a team other than their stored current team.

    Rows are counted per player id and team before the join with players, so
    the join sees one row per player and team, however active the player.
    """
    per_team = kept_box_rows.groupBy("PLAYER_ID", "TEAM_ID").agg(F.count(F.lit(1)).alias("_games"))
    per_player = per_team.join(
        players.select(F.col("player_id").alias("PLAYER_ID"), F.col("team_id").alias("_current")),
        "PLAYER_ID",
    )
    counts = per_player.groupBy("PLAYER_ID").agg(
        F.sum(F.when(~F.col("TEAM_ID").eqNullSafe(F.col("_current")), F.col("_games")).otherwise(0)).alias("other_team_games"),
        F.sum("_games").alias("total_games"),
    ).where(F.col("other_team_games") > 0)
    return counts.join(players.withColumnRenamed("player_id", "PLAYER_ID"), "PLAYER_ID").select(
        F.col("PLAYER_ID").alias("player_id"), "player_name", "team_id", "other_team_games", "total_games")


def season_averages_rollup(joined: DataFrame) -> DataFrame:
    """Games and mean points, rebounds and assists per player id and season."""
    g = joined.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("points").cast("bigint")).alias("_pts"),
        F.sum(F.col("rebounds").cast("bigint")).alias("_reb"),
        F.sum(F.col("assists").cast("bigint")).alias("_ast"),
    )

    def avg4(total: str):
        return round_ratio_decimal(F.col(total), F.col("_n"), 4, 12)

    return g.select(
        F.xxhash64("player_id", "season").alias("season_id"),
        "player_id", "season",
        F.col("_n").cast("int").alias("games_played"),
        avg4("_pts").alias("avg_points"),
        avg4("_reb").alias("avg_rebounds"),
        avg4("_ast").alias("avg_assists"),
    )
