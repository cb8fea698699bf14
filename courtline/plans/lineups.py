"""Who played for which team and when: rosters as of a game, absences, team-mates, corrections, and the scoring cube.

``lines`` are stored player lines with the team that each was played for (:func:`courtline.plans.matchups.team_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.selection import first_by_seq
from courtline.plans import ingest

#: The id that stands for any unregistered guest; its rows in one game can be different people.
GUEST = 1999999
STATS = ("minutes_played", "points", "rebounds", "assists", "steals", "blocks", "turnovers", "plus_minus")


def _is_home(team: str):
    return F.when(F.col(team) == F.col("home_team_id"), 1).when(F.col(team) == F.col("away_team_id"), 0)


def roster_team_at_game(lines: DataFrame, valid_rosters: DataFrame) -> DataFrame:
    """Each line with the team whose roster listed the player last before the day of the game.

    A roster row counts until the player's next one is fetched, so at most one is in force at a time and the join
    needs no window over a player's games.
    """
    fetched = F.unix_micros("fetched_at")
    by_player = Window.partitionBy("PLAYER_ID").orderBy("fetched_at", "feed_seq")
    listed = valid_rosters.select(
        F.col("PLAYER_ID").alias("_player"), F.col("team_id").alias("roster_team_id"), fetched.alias("_from"),
        F.lead(fetched).over(by_player).alias("_until"))
    start = F.unix_date("game_date").cast("bigint") * 86_400_000_000
    in_force = (F.col("player_id") == F.col("_player")) & (F.col("_from") < start) & (F.col("_until").isNull() | (F.col("_until") >= start))
    return lines.join(listed, in_force, "left").select(
        "game_id", "player_id", "game_date", "roster_team_id", F.col("team_id").alias("played_team_id"),
        _is_home("roster_team_id").cast("int").alias("is_home"))


def games_missed(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Absences: the team's games between two lines of a player for it, or after the last one of a season.

    Lines are first gathered by player and date, so even the busiest id has few rows for each season.
    """
    days = lines.groupBy("player_id", "season", "game_date").agg(
        F.min_by("team_id", "game_id").alias("first_team"), F.max_by("team_id", "game_id").alias("team_id"))
    by_date = Window.partitionBy("player_id", "season").orderBy("game_date")
    spans = days.select("player_id", "season", "team_id", F.col("game_date").alias("last_played"),
                        F.lead("game_date").over(by_date).alias("returned"), F.lead("first_team").over(by_date).alias("next_team"))

    # For each date with a game or a line: the team's games up to it, before it, and in the whole season.
    sides = games.select("season", "game_date", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"), F.lit(1).alias("n"))
    dates = lines.select("season", "game_date", "team_id", F.lit(0).alias("n")).distinct()
    team_dates = sides.unionByName(dates).groupBy("season", "team_id", "game_date").agg(F.sum("n").alias("n"))
    by_team = Window.partitionBy("season", "team_id")
    upto = F.sum("n").over(by_team.orderBy("game_date"))
    counted = team_dates.select("season", "team_id", "game_date", upto.alias("upto"), (upto - F.col("n")).alias("before"),
                                F.sum("n").over(by_team).alias("all_games"))
    left = counted.select("season", "team_id", F.col("game_date").alias("last_played"), "upto", "all_games")
    back = counted.select("season", "team_id", F.col("game_date").alias("returned"), "before")
    missed = F.when(F.col("returned").isNull(), F.col("all_games") - F.col("upto")).when(
        F.col("next_team") == F.col("team_id"), F.col("before") - F.col("upto"))
    return (
        spans.join(left, ["season", "team_id", "last_played"]).join(back, ["season", "team_id", "returned"], "left")
        .select("player_id", "season", "team_id", "last_played", "returned", missed.alias("games_missed")).where("games_missed > 0"))


def scoring_cube(lines: DataFrame, team_list: DataFrame) -> DataFrame:
    """Scoring for every combination of season, league, venue and player, with all subtotals; NULL means all.

    Lines are added up by all four first, and the subtotals are taken from those sums.  Games are counted from one
    row per game and venue: with a player given each line is a game of its own.
    """
    leagues = first_by_seq(team_list, ["id"], ["league_id"]).select(F.col("id").alias("home_team_id"), "league_id")
    venue = F.when(_is_home("team_id") == 1, "home").when(_is_home("team_id") == 0, "away").otherwise("neither")
    rows = lines.join(leagues, "home_team_id").withColumn("venue", venue)
    dims = ["season", "league_id", "venue"]
    cells = rows.groupBy(*dims, "player_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("points").cast("bigint")).alias("total_points"))
    sums = cells.withColumn("member", F.col("player_id")).cube(*dims, "player_id").agg(
        F.grouping_id().alias("level"), F.count_distinct("member").alias("players"),
        F.sum("lines").alias("lines"), F.sum("total_points").alias("total_points"))
    games = rows.select(*dims, "game_id").distinct().cube(*dims).agg(
        (F.grouping_id() * 2 + 1).alias("level_"), F.count_distinct("game_id").alias("all_games")
    ).withColumnsRenamed({d: f"{d}_" for d in dims})
    same = [F.col("level") == F.col("level_"), *[F.col(d).eqNullSafe(F.col(f"{d}_")) for d in dims]]
    return sums.join(games, same, "left").select(
        *dims, "player_id", F.coalesce("all_games", "lines").alias("games"), "players", "lines", "total_points",
        (F.col("total_points") / F.col("lines")).alias("avg_points"))


def teammate_absence_effect(lines: DataFrame) -> DataFrame:
    """Each player's mean points for a team with and without each team-mate, where there are games of both kinds.

    Only team-mates of one game are paired, a dozen or two at a time; games without one follow from the player's totals.
    Lines are dealt by team and season first, so that all games of a pair are in one task and add up there.
    """
    lines = lines.select("season", "team_id", "game_id", "player_id", "points").repartition("season", "team_id")
    points = F.sum(F.col("points").cast("bigint"))
    own = lines.groupBy("season", "team_id", "player_id").agg(F.count(F.lit(1)).alias("n"), points.alias("s"))
    games = lines.groupBy("season", "team_id", "game_id").agg(F.collect_list(F.struct("player_id", "points")).alias("played"))
    shared = games.select("season", "team_id", "played", F.inline("played")).select(
        "season", "team_id", "player_id", "points", F.explode("played.player_id").alias("teammate_id")).where(
        F.col("player_id") != F.col("teammate_id"))
    pairs = shared.groupBy("season", "team_id", "player_id", "teammate_id").agg(F.count(F.lit(1)).alias("games_with"), points.alias("with"))
    both = pairs.join(own, ["season", "team_id", "player_id"]).where(F.col("n") > F.col("games_with"))
    without = F.col("n") - F.col("games_with")
    return both.select(
        "season", "team_id", "player_id", "teammate_id", "games_with", without.alias("games_without"),
        (F.col("with") / F.col("games_with")).alias("avg_points_with"), ((F.col("s") - F.col("with")) / without).alias("avg_points_without"),
    ).withColumn("effect", F.col("avg_points_without") - F.col("avg_points_with"))


def corrected_stats(stats: DataFrame, player_box: DataFrame, loaded: DataFrame) -> DataFrame:
    """The stored player lines with the values of the latest delivery of each; ids and the guest's lines stay."""
    latest = ingest.load_player_stats(player_box.withColumn("feed_seq", -F.col("feed_seq")), loaded).where(F.col("player_id") != GUEST)
    new = latest.select("game_id", "player_id", F.struct(*STATS).alias("new"))
    return stats.join(new, ["game_id", "player_id"], "left").select(*[
        F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c) if c in STATS else F.col(c) for c in stats.columns])


def changed_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each value that differs between two versions of the player lines."""
    def values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("game_id", "player_id", F.struct(*[F.col(c).cast("decimal(12,2)").alias(c) for c in STATS]).alias(name))

    pairs = F.array(*[F.struct(F.lit(c).alias("stat"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in STATS])
    return values(old, "old").join(values(new, "new"), ["game_id", "player_id"]).where("not (old <=> new)").select(
        "game_id", "player_id", F.inline(pairs)).where("not (old_value <=> new_value)")
