"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the raw feeds as views named after them (``team_list``,
``rosters``, ``game_list``, ``player_box``, ``team_box``, ``player_directory``,
``player_log``) and restates the whole season load in SQL before the
question itself, so it checks the load and the query together.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Query name -> the SQL pieces that follow the season tables, in order.
PIECES = {
    "load_teams": ["load_teams"],
    "load_rosters": ["load_rosters"],
    "rejected_roster_rows": ["rejected_roster_rows"],
    "parse_minutes": ["parse_minutes"],
    "quarantine_games": ["quarantine_games"],
    "load_games_and_stats": ["quarantine_games"],
    "pair_games": ["pair_games"],
    "load_player_stats": ["load_player_stats"],
    "load_team_stats": ["load_team_stats"],
    "backfill_players": ["backfill_players"],
    "star_join": ["star_join"],
    "hot_cold_players": ["hot_cold_players"],
    "home_away_splits": ["home_away_groups", "home_away_splits"],
    "home_away_all_players": ["home_away_groups", "home_away_all_players"],
    "rest_days_effect": ["rest_groups", "rest_days_effect"],
    "rest_split_all_players": ["rest_groups", "rest_split_all_players"],
    "player_list": ["player_list"],
    "player_timeline": ["player_timeline"],
    "player_form_summary": ["player_form_summary"],
    "season_averages_rollup": ["season_averages_rollup"],
    "traded_players": ["traded_players"],
    "engineer_features": ["feature_rows", "engineer_features"],
    "feature_audit": ["feature_rows", "feature_audit"],
    "chronological_split": ["feature_rows", "chronological_split"],
    "reconcile_game_scores": ["team_lines", "reconcile_game_scores"],
    "player_team_stints": ["team_lines", "player_team_stints"],
    "roster_team_at_game": ["team_lines", "roster_team_at_game"],
    "games_missed": ["team_lines", "games_missed"],
    "scoring_cube": ["team_lines", "scoring_cube"],
    "teammate_absence_effect": ["team_lines", "teammate_absence_effect"],
    "apply_stat_corrections": ["apply_stat_corrections"],
    "opponent_features": ["feature_rows", "team_lines", "opponent_features"],
}


def _read(piece: str) -> str:
    return (_HERE / f"{piece}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one job."""
    body = "\n".join(_read(p) for p in PIECES[name])
    return f"WITH {_read('season_tables')}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in PIECES}
