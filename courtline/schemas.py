"""Explicit schemas for the landed feeds and the stored tables.

Every read in the library passes one of these, so no column type is ever
inferred (a game id such as ``0022300001`` must stay text).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct_type(columns: str) -> T.StructType:
    """``"a BIGINT, b DECIMAL(6,2)"`` as a StructType of nullable fields."""
    fields = []
    for name, type_name, precision, scale in re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", columns):
        dtype = T.DecimalType(int(precision), int(scale)) if type_name == "DECIMAL" else _TYPES[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# Landed feeds, as fetched.  Upper-case names are the feed's own.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "team_list": struct_type(
        "id BIGINT, full_name STRING, abbreviation STRING, league_id STRING, "
        "feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
    "rosters": struct_type(
        "PLAYER_ID BIGINT, PLAYER STRING, POSITION STRING, HEIGHT STRING, WEIGHT STRING, "
        "BIRTH_DATE STRING, team_id BIGINT, season STRING, feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
    "game_list": struct_type(
        "GAME_ID STRING, GAME_DATE STRING, MATCHUP STRING, TEAM_ID BIGINT, PTS INT, "
        "season STRING, league_id STRING, feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
    "player_box": struct_type(
        "game_id STRING, PLAYER_ID BIGINT, PLAYER_NAME STRING, TEAM_ID BIGINT, MIN STRING, "
        "PTS DOUBLE, REB DOUBLE, AST DOUBLE, STL DOUBLE, BLK DOUBLE, TO DOUBLE, PLUS_MINUS DOUBLE, "
        "feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
    "team_box": struct_type(
        "game_id STRING, TEAM_ID BIGINT, PTS INT, REB INT, AST INT, TO INT, FG_PCT DOUBLE, "
        "FG3_PCT DOUBLE, feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
    "player_log": struct_type(
        "player_id BIGINT, season STRING, Game_ID STRING, GAME_DATE STRING, MATCHUP STRING, "
        "PTS INT, REB INT, AST INT, feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
    "player_directory": struct_type(
        "id BIGINT, full_name STRING, first_name STRING, last_name STRING, is_active BOOLEAN"
    ),
    "schedule": struct_type(
        "GAME_ID STRING, GAME_DATE STRING, HOME_TEAM_ID BIGINT, AWAY_TEAM_ID BIGINT, season STRING, "
        "league_id STRING, feed_seq BIGINT, fetched_at TIMESTAMP"
    ),
}

# Feeds that the season load consumes (the player log and directory are read by lookups only).
LOAD_FEEDS = ("team_list", "rosters", "game_list", "player_box", "team_box")

# Stored tables.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "teams": struct_type(
        "team_id BIGINT, team_name STRING, abbreviation STRING, conference STRING, division STRING"
    ),
    "players": struct_type(
        "player_id BIGINT, player_name STRING, team_id BIGINT, position STRING, height STRING, "
        "weight INT, birth_date DATE"
    ),
    "games": struct_type(
        "game_id STRING, game_date DATE, season STRING, home_team_id BIGINT, away_team_id BIGINT, "
        "home_score INT, away_score INT"
    ),
    "player_game_stats": struct_type(
        "stat_id BIGINT, game_id STRING, player_id BIGINT, minutes_played DECIMAL(6,2), "
        "points INT, rebounds INT, assists INT, steals INT, blocks INT, turnovers INT, plus_minus INT"
    ),
    "team_game_stats": struct_type(
        "stat_id BIGINT, game_id STRING, team_id BIGINT, points INT, rebounds INT, assists INT, "
        "turnovers INT, field_goal_pct DECIMAL(5,3), three_point_pct DECIMAL(5,3)"
    ),
    "player_season_averages": struct_type(
        "season_id BIGINT, player_id BIGINT, season STRING, games_played INT, "
        "avg_points DECIMAL(12,4), avg_rebounds DECIMAL(12,4), avg_assists DECIMAL(12,4)"
    ),
    # Load bookkeeping: one decision per game found, the roster quarantine and the audit.
    "game_decisions": struct_type(
        "game_id STRING, status STRING, reason STRING, game_date DATE, season STRING, "
        "league_id STRING, home_team_id BIGINT, away_team_id BIGINT, home_score INT, away_score INT"
    ),
    "rejected_roster_rows": struct_type("feed_seq BIGINT, player_id BIGINT, reason STRING"),
    "load_audit": struct_type("table_name STRING, status STRING, rows BIGINT"),
    "constraint_violations": struct_type("table_name STRING, rule_name STRING, violations BIGINT"),
}

# Natural keys of the stored tables; inserts skip keys that are already stored.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "teams": ("team_id",),
    "players": ("player_id",),
    "games": ("game_id",),
    "player_game_stats": ("game_id", "player_id"),
    "team_game_stats": ("game_id", "team_id"),
    "player_season_averages": ("player_id", "season"),
    "rejected_roster_rows": ("feed_seq",),
}

TABLE_SCHEMAS["player_block_totals"] = struct_type(
    "game_id STRING, player_id BIGINT, season STRING, first_seq BIGINT, player_name STRING, team_id BIGINT, "
    "games BIGINT, points BIGINT, rebounds BIGINT, assists BIGINT")

# Feed rows received so far, kept by incremental merges (one row per delivery).
for _kind in LOAD_FEEDS:
    TABLE_SCHEMAS[f"received_{_kind}"] = FEED_SCHEMAS[_kind]
    TABLE_KEYS[f"received_{_kind}"] = ("feed_seq",)

# Tables stored in blocks of neighbouring ids, with the column that decides a row's block.  Leagues number
# their games in the order of play, so new rows fall into few blocks of the game tables, and a merge
# rewrites those alone.  All games whose ids differ in the last digits only share a block.
TABLE_BLOCKS: dict[str, str] = {
    "games": "game_id",
    "player_game_stats": "game_id",
    "team_game_stats": "game_id",
    "game_decisions": "game_id",
    "received_game_list": "game_id",
    "received_player_box": "game_id",
    "received_team_box": "game_id",
    "player_block_totals": "game_id",
    "player_season_averages": "season",
    "player_form": "player_id",
    "player_features": "player_id",
}
BLOCK = "block"
BLOCK_DIGITS_CONF = "spark.courtline.store.blockDigits"
DEFAULT_BLOCK_DIGITS = 3

# The six tables of the relational model.
CORE_TABLES = (
    "teams",
    "players",
    "games",
    "player_game_stats",
    "team_game_stats",
    "player_season_averages",
)

PLAYER_GAMES_SCHEMA = struct_type(
    "player_id BIGINT, player_name STRING, game_id STRING, game_date DATE, "
    "home_team_id BIGINT, away_team_id BIGINT, team_id BIGINT, points INT, "
    "minutes_played DECIMAL(6,2)"
)

FEATURE_COLUMNS = (
    "rolling_10_avg",
    "season_avg_so_far",
    "is_home",
    "days_rest",
    "is_back_to_back",
    "hot_cold_diff",
)

FEATURES_SCHEMA = struct_type(
    "player_id BIGINT, player_name STRING, game_id STRING, game_date DATE, "
    "home_team_id BIGINT, away_team_id BIGINT, team_id BIGINT, points INT, "
    "minutes_played DECIMAL(6,2), rolling_10_avg DOUBLE, season_avg_so_far DOUBLE, "
    "is_home INT, days_rest INT, is_back_to_back INT, hot_cold_diff DOUBLE, target_over INT"
)
