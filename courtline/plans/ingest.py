"""Feed-to-table transforms of the season load.

Every function here is a pure ``DataFrame -> DataFrame`` step; writing is left
to :mod:`courtline.plans.season`.  All per-game work groups or partitions by
game id, which is bounded (a game has a few dozen rows), and per-player picks
are partial aggregates, so the guest id (a tenth of all rows) never lands in a
single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import parse_feed_date, parse_iso_date
from courtline.functions.minutes import minutes_malformed, parse_minutes
from courtline.functions.numbers import nan_to_null, zero_fill_int
from courtline.operators.selection import count_distinct_seq, dealing, first_by_seq

# Statuses a game can get.
LOADED, SKIPPED, ERROR = "loaded", "skipped", "error"

# A home row's MATCHUP reads 'HOME vs. AWAY'; the dot matches any character.
HOME_PATTERN = "vs."
AWAY_MARK = "@"


def load_teams(team_list: DataFrame) -> DataFrame:
    """Teams from the team list: the first listing of each id supplies the values."""
    first = first_by_seq(team_list, ["id"], ["full_name", "abbreviation"])
    return first.select(
        F.col("id").alias("team_id"),
        F.col("full_name").alias("team_name"),
        F.col("abbreviation"),
        F.lit(None).cast("string").alias("conference"),
        F.lit(None).cast("string").alias("division"),
    )


def known_teams(teams: DataFrame) -> DataFrame:
    return teams.select(F.col("team_id").alias("_team_id")).distinct().withColumn("_known", F.lit(True))


def _flag_team(df: DataFrame, col: str, teams: DataFrame) -> DataFrame:
    """Add ``_known``: whether ``col`` is a known team id (NULL ids are unknown)."""
    flagged = df.join(known_teams(teams), F.col(col) == F.col("_team_id"), "left")
    return flagged.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))).drop("_team_id")


# --- rosters -----------------------------------------------------------------

def roster_checks(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Every roster row with ``reason`` naming the first rule it breaks (NULL if valid).

    A missing weight or birth date is as good as an empty one.
    """
    weight, birth = (F.coalesce(F.col(c), F.lit("")) for c in ("WEIGHT", "BIRTH_DATE"))
    weight_ok = (weight == "") | weight.rlike("^[0-9]+$")
    birth_ok = (birth == "") | parse_feed_date(birth).isNotNull()
    flagged = _flag_team(rosters, "team_id", teams)
    reason = (
        F.when(~weight_ok, F.lit("invalid weight"))
        .when(~birth_ok, F.lit("invalid birth date"))
        .when(~F.col("_known"), F.lit("unknown team"))
    )
    return flagged.withColumn("reason", reason).drop("_known")


def rejected_roster_rows(checked: DataFrame) -> DataFrame:
    """The roster quarantine: one row per invalid delivery."""
    bad = checked.where(F.col("reason").isNotNull())
    return first_by_seq(bad, ["feed_seq"], ["PLAYER_ID", "reason"]).select(
        "feed_seq", F.col("PLAYER_ID").alias("player_id"), "reason"
    )


def load_rosters(checked: DataFrame) -> DataFrame:
    """Roster players: per player id, the valid row with the lowest ``feed_seq``."""
    valid = checked.where(F.col("reason").isNull())
    first = first_by_seq(
        valid, ["PLAYER_ID"], ["PLAYER", "team_id", "POSITION", "HEIGHT", "WEIGHT", "BIRTH_DATE"]
    )
    return first.select(
        F.col("PLAYER_ID").alias("player_id"),
        F.col("PLAYER").alias("player_name"),
        F.col("team_id"),
        F.col("POSITION").alias("position"),
        F.col("HEIGHT").alias("height"),
        F.nullif(F.col("WEIGHT"), F.lit("")).try_cast("int").alias("weight"),
        parse_feed_date(F.nullif(F.col("BIRTH_DATE"), F.lit(""))).alias("birth_date"),
    )


# --- games -------------------------------------------------------------------

def _side(is_side: Column, cols) -> Column:
    """The first (lowest ``feed_seq``) row of one side, as a struct."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.when(is_side, F.col("feed_seq")))


def decide_games(game_list: DataFrame, player_box: DataFrame, team_box: DataFrame,
                 teams: DataFrame) -> DataFrame:
    """One outcome per game id found in the game list, with the paired game row.

    ``skipped``: not exactly two distinct rows.  ``error``: a missing side, an
    unknown team, missing points, a bad date, no box score, malformed minutes
    or an unknown team in a box score.  Otherwise ``loaded``.
    """
    gl = _flag_team(game_list, "TEAM_ID", teams)
    is_home = F.col("MATCHUP").rlike(HOME_PATTERN)
    is_away = F.col("MATCHUP").contains(AWAY_MARK)
    side_cols = ["TEAM_ID", "PTS", "GAME_DATE", "season", "league_id", "_known"]
    games = gl.groupBy(F.col("GAME_ID").alias("game_id")).agg(
        count_distinct_seq().alias("_rows"),
        _side(is_home, side_cols).alias("_home"),
        _side(is_away, side_cols).alias("_away"),
    )

    pb = _flag_team(player_box.select("game_id", "TEAM_ID", "MIN"), "TEAM_ID", teams)
    box = pb.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_box_rows"),
        F.bool_or(minutes_malformed(F.col("MIN"))).alias("_bad_minutes"),
        F.bool_or(~F.col("_known")).alias("_bad_box_team"),
    )
    tb = _flag_team(team_box.select("game_id", "TEAM_ID"), "TEAM_ID", teams)
    tbox = tb.groupBy("game_id").agg(F.bool_or(~F.col("_known")).alias("_bad_team_box_team"))

    g = games.join(box, "game_id", "left").join(tbox, "game_id", "left")
    home_date = parse_iso_date(F.col("_home.GAME_DATE"))
    reason = (
        F.when(F.col("_home").isNull(), F.lit("no home row"))
        .when(F.col("_away").isNull(), F.lit("no away row"))
        .when(~F.col("_home._known") | ~F.col("_away._known"), F.lit("unknown team in game list"))
        .when(F.col("_home.PTS").isNull() | F.col("_away.PTS").isNull(), F.lit("missing points"))
        .when(home_date.isNull(), F.lit("invalid game date"))
        .when(F.col("_box_rows").isNull(), F.lit("no box score"))
        .when(F.col("_bad_minutes"), F.lit("malformed minutes"))
        .when(F.col("_bad_box_team"), F.lit("unknown team in player box score"))
        .when(F.coalesce(F.col("_bad_team_box_team"), F.lit(False)), F.lit("unknown team in team box score"))
    )
    g = g.withColumn("_reason", F.when(F.col("_rows") == 2, reason))
    status = (
        F.when(F.col("_rows") != 2, F.lit(SKIPPED))
        .when(F.col("_reason").isNotNull(), F.lit(ERROR))
        .otherwise(F.lit(LOADED))
    )
    return g.select(
        "game_id",
        status.alias("status"),
        F.col("_reason").alias("reason"),
        home_date.alias("game_date"),
        F.col("_home.season").alias("season"),
        F.col("_home.league_id").alias("league_id"),
        F.col("_home.TEAM_ID").alias("home_team_id"),
        F.col("_away.TEAM_ID").alias("away_team_id"),
        F.col("_home.PTS").alias("home_score"),
        F.col("_away.PTS").alias("away_score"),
    )


def game_outcomes(decisions: DataFrame) -> DataFrame:
    return decisions.select("game_id", "status", "reason")


def pair_games(decisions: DataFrame) -> DataFrame:
    """The games table rows: loaded games, home and away side folded into one row."""
    return decisions.where(F.col("status") == LOADED).select(
        "game_id", "game_date", "season", "home_team_id", "away_team_id", "home_score", "away_score")


def loaded_game_ids(decisions: DataFrame) -> DataFrame:
    """Loaded games with their season."""
    return decisions.where(F.col("status") == LOADED).select("game_id", "season")


# --- box scores ---------------------------------------------------------------

def _stat_id(game_id: Column, member: Column) -> Column:
    """A number that follows from the game's number and the member's id alone, so later rows never change it.

    Game ids of another form than the feed's ten digits get a hash in the negative range.
    """
    fits = game_id.rlike("^[0-9]{10}$") & (game_id.cast("bigint") < 1 << 32) & member.between(0, (1 << 31) - 1)
    hashed = -F.pmod(F.xxhash64(game_id, member), F.lit(1 << 62)) - F.lit(1)
    return F.when(fits, game_id.cast("bigint") * F.lit(1 << 31) + member).otherwise(hashed)


def _first_per_game_member(rows: DataFrame, member: str, loaded: DataFrame) -> DataFrame:
    """Per (game, member) of loaded games, the lowest ``feed_seq`` row with the game's season.

    Rows are dealt out by game once, which serves both the pick and the join, and the picks of a task stay
    in memory.  The loaded games are never sent whole to every machine.
    """
    cols = [c for c in rows.columns if c not in ("game_id", member, "feed_seq", "fetched_at")]
    deal = dealing(rows, ["game_id"])
    first = first_by_seq(rows.repartition(*deal), ["game_id", member], cols)
    return first.join(loaded.repartition(*deal).hint("shuffle_hash"), "game_id")


def _numbered(first: DataFrame, member: str) -> DataFrame:
    return first.withColumn("stat_id", _stat_id(F.col("game_id"), F.col(member)))


def played_rows(player_box: DataFrame, loaded: DataFrame) -> DataFrame:
    """Box rows of loaded games for players who played (MIN not NULL), with the game's season."""
    return player_box.where(F.col("MIN").isNotNull()).join(loaded.hint("shuffle_hash"), "game_id")


def kept_player_box_rows(player_box: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per (game, player) of loaded games, the played row the load keeps (without stat ids), its minutes as a number."""
    played = player_box.where(F.col("MIN").isNotNull())
    return _first_per_game_member(played.withColumn("minutes_played", parse_minutes(F.col("MIN"))).drop("MIN"), "PLAYER_ID", loaded)


def load_player_stats(player_box: DataFrame, loaded: DataFrame) -> DataFrame:
    """player_game_stats rows: one per (game, player), minutes parsed, stats zero-filled."""
    return player_stats(kept_player_box_rows(player_box, loaded))


def player_stats(kept: DataFrame) -> DataFrame:
    """player_game_stats rows from the box rows that the load keeps."""
    return _numbered(kept, "PLAYER_ID").select(
        "stat_id",
        "game_id",
        F.col("PLAYER_ID").alias("player_id"),
        "minutes_played",
        zero_fill_int(F.col("PTS")).alias("points"),
        zero_fill_int(F.col("REB")).alias("rebounds"),
        zero_fill_int(F.col("AST")).alias("assists"),
        zero_fill_int(F.col("STL")).alias("steals"),
        zero_fill_int(F.col("BLK")).alias("blocks"),
        zero_fill_int(F.col("TO")).alias("turnovers"),
        zero_fill_int(F.col("PLUS_MINUS")).alias("plus_minus"),
    )


def load_team_stats(team_box: DataFrame, loaded: DataFrame) -> DataFrame:
    """team_game_stats rows: one per (game, team); missing values stay missing."""
    kept = _numbered(_first_per_game_member(team_box, "TEAM_ID", loaded), "TEAM_ID")
    return kept.select(
        "stat_id",
        "game_id",
        F.col("TEAM_ID").alias("team_id"),
        F.col("PTS").alias("points"),
        F.col("REB").alias("rebounds"),
        F.col("AST").alias("assists"),
        F.col("TO").alias("turnovers"),
        nan_to_null(F.col("FG_PCT")).try_cast("decimal(5,3)").alias("field_goal_pct"),
        nan_to_null(F.col("FG3_PCT")).try_cast("decimal(5,3)").alias("three_point_pct"),
    )


def backfill_players(player_box: DataFrame, loaded: DataFrame, roster_players: DataFrame) -> DataFrame:
    """Stub players for ids that played in a loaded game but are on no roster.

    Lines of players on rosters, which are most, go first.
    """
    listed = roster_players.select(F.col("player_id").alias("PLAYER_ID"))
    lines = played_rows(player_box.join(listed, "PLAYER_ID", "left_anti"), loaded)
    stubs = first_by_seq(lines, ["PLAYER_ID"], ["PLAYER_NAME", "TEAM_ID"])
    return stubs.select(
        F.col("PLAYER_ID").alias("player_id"),
        F.col("PLAYER_NAME").alias("player_name"),
        F.col("TEAM_ID").alias("team_id"),
        F.lit(None).cast("string").alias("position"),
        F.lit(None).cast("string").alias("height"),
        F.lit(None).cast("int").alias("weight"),
        F.lit(None).cast("date").alias("birth_date"),
    )


def parse_minutes_rows(player_box: DataFrame) -> DataFrame:
    """Minutes of every delivered row with non-NULL MIN, and whether it is malformed."""
    rows = player_box.where(F.col("MIN").isNotNull()).select("feed_seq", "MIN").dropDuplicates(["feed_seq"])
    return rows.select(
        "feed_seq",
        parse_minutes(F.col("MIN")).alias("minutes"),
        minutes_malformed(F.col("MIN")).alias("malformed"),
    )
