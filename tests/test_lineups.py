"""Rosters as of a game, absences, subtotals, corrections and ratings on small rows that are made up for the tests."""

import datetime as dt

import numpy as np

from courtline.plans import ingest, lineups, quality, ratings, season
from courtline.schemas import TABLE_SCHEMAS
from courtline.sources.store import Store
from small_tables import feed, rows_of
from test_ingest import _box, _game, _small_feeds


def _day(d):
    return dt.date(2024, 1, d)


def _lines(spark, rows):
    """Rows of (game, day, home, away, player, team, points)."""
    return spark.createDataFrame(
        [(g, _day(d), "2023-24", h, a, p, t, pts) for g, d, h, a, p, t, pts in rows],
        "game_id string, game_date date, season string, home_team_id long, away_team_id long, player_id long, team_id long, points int")


def test_rosters_count_from_the_day_after_their_fetch(spark):
    lines = _lines(spark, [("1", 1, 10, 20, 7, 10, 5), ("2", 2, 10, 20, 7, 10, 5), ("3", 5, 10, 20, 7, 10, 5), ("4", 9, 10, 30, 7, 10, 5), ("4", 9, 10, 30, 8, 30, 5)])
    at = lambda d, h=12: dt.datetime(2024, 1, d, h)
    rosters = feed(spark, "rosters", [
        {"PLAYER_ID": 7, "team_id": 10, "fetched_at": at(1)}, {"PLAYER_ID": 7, "team_id": 20, "fetched_at": at(4)},
        {"PLAYER_ID": 7, "team_id": 40, "fetched_at": at(5, 0)}, {"PLAYER_ID": 7, "team_id": 20, "fetched_at": at(5, 0)}])
    got = rows_of(lineups.roster_team_at_game(lines, rosters), "game_id", "player_id", "played_team_id")
    assert got == [("1", 7, 10), ("2", 7, 10), ("3", 7, 10), ("4", 7, 10), ("4", 8, 30)]
    teams = {(r.game_id, r.player_id): (r.roster_team_id, r.is_home) for r in lineups.roster_team_at_game(lines, rosters).collect()}
    assert teams == {("1", 7): (None, None), ("2", 7): (10, 1), ("3", 7): (20, 0), ("4", 7): (20, None), ("4", 8): (None, None)}


def test_absences_end_with_the_next_game_or_the_season(spark):
    games = spark.createDataFrame(
        [(str(d), _day(d), "2023-24", 10, 20, 1, 0) for d in range(1, 9)], TABLE_SCHEMAS["games"])
    lines = _lines(spark, [("1", 1, 10, 20, 7, 10, 5), ("4", 4, 10, 20, 7, 10, 5), ("5", 5, 10, 20, 7, 20, 5),
                           ("8", 8, 10, 20, 7, 20, 5), ("6", 6, 10, 20, 8, 10, 5)])
    assert rows_of(lineups.games_missed(lines, games)) == [
        (7, "2023-24", 10, _day(1), _day(4), 2), (7, "2023-24", 20, _day(5), _day(8), 2), (8, "2023-24", 10, _day(6), None, 2)]


def test_corrections_apply_once_and_spare_the_guest(spark, scratch):
    feeds = _small_feeds(spark)
    feeds["game_list"] = feed(spark, "game_list", _game("0000000001"))
    feeds["player_box"] = feed(spark, "player_box", [
        _box("0000000001", 1, pts=10.0, seq=1), _box("0000000001", 1, pts=12.0, minutes="", seq=9), _box("0000000001", 1, minutes=None, seq=10),
        _box("0000000001", lineups.GUEST, pts=3.0, seq=2), _box("0000000001", lineups.GUEST, pts=4.0, seq=3)])
    store = Store(spark, f"{scratch}/store")
    season.season_load(spark, feeds, store)
    old, loaded = store.read("player_game_stats"), ingest.loaded_game_ids(season.decisions(store))
    new = lineups.corrected_stats(old, feeds["player_box"], loaded)
    changes = sorted((r.stat, r.old_value and float(r.old_value), r.new_value and float(r.new_value)) for r in lineups.changed_stats(old, new).collect())
    assert changes == [("minutes_played", 12.5, None), ("points", 10.0, 12.0)]
    assert lineups.changed_stats(new, lineups.corrected_stats(new, feeds["player_box"], loaded)).count() == 0


def test_ratings_minimise_the_squared_errors(spark):
    rng = np.random.default_rng(2)
    teams = [1, 2, 3, 4, 11, 12, 13]
    games = [(int(a), int(b), int(rng.integers(80, 120)), int(rng.integers(80, 120)))
             for group in (teams[:4], teams[4:]) for a in group for b in group if a != b for _ in range(rng.integers(1, 4))]
    table = spark.createDataFrame([(str(i), _day(1), "s", *g) for i, g in enumerate(games)], TABLE_SCHEMAS["games"])
    listed = feed(spark, "team_list", [{"id": t, "league_id": "a" if t < 10 else "b"} for t in teams])
    found = {r.team_id: r for r in ratings.team_power_ranking(table, listed).collect()}
    rows = np.zeros((len(games) + len(teams), len(teams) + 1))
    for row, (a, b, _, _) in zip(rows, games):
        row[[teams.index(a), teams.index(b), -1]] = 1, -1, 1
    rows[len(games):, :-1] = np.eye(len(teams))
    best = np.linalg.lstsq(rows, np.array([h - a for *_, h, a in games] + [0] * len(teams)), rcond=None)[0]
    assert np.allclose([found[t].rating for t in teams], best[:-1])
    for league in (teams[:4], teams[4:]):
        assert [found[t].rank for t in sorted(league, key=lambda t: -found[t].rating)] == list(range(1, len(league) + 1))


def test_broken_tables_are_reported(spark):
    rows = {
        "teams": [(1, "One"), (1, None), (None, "None")], "players": [(7, None, 1), (8, "Eight", 5)],
        "games": [("a", None, "s", 1, 9), ("b", _day(1), "s", None, 1)],
        "player_game_stats": [(1, "a", 7), (1, "a", 7), (2, "x", 99)], "team_game_stats": [(1, "a", 1), (None, "a", None)],
    }
    tables = {}
    for name, values in rows.items():
        fields = TABLE_SCHEMAS[name]
        tables[name] = spark.createDataFrame([v + (None,) * (len(fields) - len(v)) for v in values], fields)
    found = {r.rule_name: r.violations for r in quality.check_constraints(tables).collect()}
    assert found == {
        "teams.(team_id) not null": 1, "teams.(team_id) unique": 2, "teams.team_name not null": 1, "players.player_name not null": 1,
        "players.team_id -> teams": 1, "games.game_date not null": 1, "games.away_team_id -> teams": 1,
        "player_game_stats.(stat_id) unique": 2, "player_game_stats.(game_id, player_id) unique": 2,
        "player_game_stats.player_id -> players": 1, "player_game_stats.game_id -> games": 1,
        "team_game_stats.(stat_id) not null": 1, "team_game_stats.(game_id, team_id) not null": 1}


def test_pairs_of_team_mates_add_up_without_a_shuffle(spark):
    lines = _lines(spark, [("1", 1, 10, 20, 7, 10, 5), ("1", 1, 10, 20, 8, 10, 3), ("2", 2, 10, 20, 7, 10, 9)])
    found = lineups.teammate_absence_effect(lines)
    assert rows_of(found, "player_id", "teammate_id", "games_with", "games_without", "effect") == [(7, 8, 1, 1, 4.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "teammate_id" in line]


def test_a_league_season_takes_its_box_scores_without_a_shuffle(spark):
    box = season.league_season(_small_feeds(spark), "2023-24", "00")["player_box"]
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the game list were large
    try:
        assert "SortMergeJoin" not in box._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
