"""Load semantics on small hand-made feeds (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from small_tables import feed, rows_of
from courtline.operators import selection
from courtline.plans import ingest, season
from courtline.plans.quality import check_constraints
from courtline.schemas import CORE_TABLES, TABLE_SCHEMAS
from courtline.sources.store import Store

T1, T2, T3 = 10, 20, 30


def _teams(spark):
    return ingest.load_teams(feed(spark, "team_list", [
        {"id": T1, "full_name": "Alpha", "abbreviation": "AAA", "league_id": "00"},
        {"id": T2, "full_name": "Beta", "abbreviation": "BBB", "league_id": "00"},
        {"id": T3, "full_name": "Gamma", "abbreviation": "CCC", "league_id": "00"},
        {"id": T1, "full_name": "Alpha Renamed", "abbreviation": "AAR", "league_id": "00"},
    ]))


def _game(gid, home=T1, away=T2, date="2024-01-05", hm="AAA vs. BBB", am="BBB @ AAA", hp=100, ap=90):
    return [
        {"GAME_ID": gid, "GAME_DATE": date, "MATCHUP": hm, "TEAM_ID": home, "PTS": hp, "season": "2023-24", "league_id": "00"},
        {"GAME_ID": gid, "GAME_DATE": date, "MATCHUP": am, "TEAM_ID": away, "PTS": ap, "season": "2023-24", "league_id": "00"},
    ]


def _box(gid, pid, team=T1, minutes="12:30", pts=10.0, name=None, reb=3.0, seq=None):
    row = {"game_id": gid, "PLAYER_ID": pid, "PLAYER_NAME": name or f"P{pid}", "TEAM_ID": team, "MIN": minutes,
           "PTS": pts, "REB": reb, "AST": 1.0, "STL": 0.0, "BLK": 0.0, "TO": 1.0, "PLUS_MINUS": 2.0}
    if seq is not None:
        row["feed_seq"] = seq
    return row


def test_first_listing_of_a_team_wins(spark):
    assert rows_of(_teams(spark), "team_id", "team_name", "abbreviation") == [
        (T1, "Alpha", "AAA"), (T2, "Beta", "BBB"), (T3, "Gamma", "CCC")]


def test_game_outcomes(spark):
    teams = _teams(spark)
    gl = (
        _game("0000000001")
        + _game("0000000002")[:1]                                   # one row: skipped
        + _game("0000000003") + _game("0000000003")[:1]             # three rows: skipped
        + _game("0000000004", hm="AAA @ BBB")                       # both '@': error
        + _game("0000000005", hm="AAA vs BBB")                      # 'vs' without the dot is still home
        + _game("0000000006", away=99)                              # unknown team
        + _game("0000000007", hp=None)                              # missing points
        + _game("0000000008", date="2024-13-01")                    # invalid date
        + _game("0000000009")                                       # no box score
        + _game("0000000010")                                       # malformed minutes
    )
    game_list = feed(spark, "game_list", gl)
    box = feed(spark, "player_box", [
        _box("0000000001", 1), _box("0000000004", 1), _box("0000000005", 1), _box("0000000006", 1),
        _box("0000000007", 1), _box("0000000008", 1), _box("0000000010", 1, minutes="1:2:3"),
        _box("0000000010", 2, minutes=None),
    ])
    team_box = feed(spark, "team_box", [{"game_id": "0000000001", "TEAM_ID": T1, "PTS": 100}])
    out = {r["game_id"]: (r["status"], r["reason"]) for r in
           ingest.decide_games(game_list, box, team_box, teams).collect()}
    assert out["0000000001"] == ("loaded", None)
    assert out["0000000002"][0] == "skipped"
    assert out["0000000003"][0] == "skipped"
    assert out["0000000004"][0] == "error"
    assert out["0000000005"] == ("loaded", None)
    assert out["0000000006"] == ("error", "unknown team in game list")
    assert out["0000000007"] == ("error", "missing points")
    assert out["0000000008"] == ("error", "invalid game date")
    assert out["0000000009"] == ("error", "no box score")
    assert out["0000000010"] == ("error", "malformed minutes")


def test_exact_copies_count_once(spark):
    teams = _teams(spark)
    gl = _game("0000000001")
    copies = [dict(r, feed_seq=i) for i, r in enumerate(gl, 1)] + [dict(gl[0], feed_seq=1)]
    out = ingest.decide_games(feed(spark, "game_list", copies), feed(spark, "player_box", [_box("0000000001", 1)]),
                              feed(spark, "team_box", []), teams)
    assert [r["status"] for r in out.collect()] == ["loaded"]


def _store(spark, scratch):
    return Store(spark, f"{scratch}/store")


def _small_feeds(spark):
    return {
        "team_list": feed(spark, "team_list", [
            {"id": T1, "full_name": "Alpha", "abbreviation": "AAA", "league_id": "00"},
            {"id": T2, "full_name": "Beta", "abbreviation": "BBB", "league_id": "00"}]),
        "rosters": feed(spark, "rosters", [
            {"PLAYER_ID": 1, "PLAYER": "Ann One", "POSITION": "", "HEIGHT": None, "WEIGHT": "", "BIRTH_DATE": "JAN 02, 2000", "team_id": T1, "season": "2023-24"},
            {"PLAYER_ID": 1, "PLAYER": "Ann Later", "POSITION": "G", "HEIGHT": "6-1", "WEIGHT": "200", "BIRTH_DATE": "2000-01-02", "team_id": T2, "season": "2023-24"},
            {"PLAYER_ID": 2, "PLAYER": "Bo Bad", "POSITION": "F", "HEIGHT": "6-5", "WEIGHT": "n/a", "BIRTH_DATE": "", "team_id": T1, "season": "2023-24"},
            {"PLAYER_ID": 3, "PLAYER": "Cy Nowhere", "POSITION": "C", "HEIGHT": "7-0", "WEIGHT": "250", "BIRTH_DATE": "", "team_id": 77, "season": "2023-24"},
        ]),
        "game_list": feed(spark, "game_list", _game("0000000001") + _game("0000000002", date="2024-01-06")
                          + _game("0000000003", away=99)),
        "player_box": feed(spark, "player_box", [
            _box("0000000001", 1, pts=10.0, reb=None, seq=1),
            _box("0000000001", 1, pts=30.0, seq=50),                           # later re-fetch: ignored
            _box("0000000001", 5, team=T2, minutes="", pts=float("nan"), name="Eve Guest ", seq=2),
            _box("0000000001", 6, team=T2, minutes=None, seq=3),               # did not play: no stub
            _box("0000000002", 1, pts=12.0, seq=4),
            _box("0000000003", 7, seq=5),                                      # only in a rejected game
        ]),
        "team_box": feed(spark, "team_box", [
            {"game_id": "0000000001", "TEAM_ID": T1, "PTS": 100, "REB": None, "FG_PCT": float("nan"), "FG3_PCT": 0.333},
            {"game_id": "0000000001", "TEAM_ID": T2, "PTS": 90, "REB": 40, "FG_PCT": 0.5, "FG3_PCT": 0.25},
            {"game_id": "0000000002", "TEAM_ID": T1, "PTS": 100},
        ]),
    }


def test_season_load_and_rerun(spark, scratch):
    store = _store(spark, scratch)
    feeds = _small_feeds(spark)
    first = {(r["table_name"], r["status"]): r["rows"] for r in season.season_load(spark, feeds, store).collect()}
    assert first[("games", "loaded")] == 2 and first[("games", "error")] == 1
    assert first[("rosters", "quarantined")] == 2
    players = {r["player_id"]: r for r in store.read("players").collect()}
    assert set(players) == {1, 5}
    assert players[1]["player_name"] == "Ann One" and players[1]["weight"] is None
    assert players[1]["birth_date"] == dt.date(2000, 1, 2) and players[1]["position"] == ""
    assert players[5]["player_name"] == "Eve Guest " and players[5]["team_id"] == T2
    stats = {(r["game_id"], r["player_id"]): r for r in store.read("player_game_stats").collect()}
    assert set(stats) == {("0000000001", 1), ("0000000001", 5), ("0000000002", 1)}
    assert stats[("0000000001", 1)]["points"] == 10 and stats[("0000000001", 1)]["rebounds"] == 0
    assert stats[("0000000001", 5)]["points"] == 0 and stats[("0000000001", 5)]["minutes_played"] is None
    assert len({r["stat_id"] for r in stats.values()}) == 3
    team = {(r["game_id"], r["team_id"]): r for r in store.read("team_game_stats").collect()}
    assert team[("0000000001", T1)]["rebounds"] is None and team[("0000000001", T1)]["field_goal_pct"] is None
    assert season.constraint_report(store).count() == 0

    before = {t: rows_of(store.read(t)) for t in ("teams", "players", "games", "player_game_stats", "team_game_stats")}
    again = season.season_load(spark, feeds, store)
    assert again.where(F.col("status") == "inserted").count() == 0
    after = {t: rows_of(store.read(t)) for t in before}
    assert after == before


def test_saved_query_with_parameters(spark, scratch):
    from courtline.plans import saved_sql
    store = _store(spark, scratch)
    season.season_load(spark, _small_feeds(spark), store)
    text = "-- points of one player\nSELECT sum(points) AS pts FROM player_game_stats WHERE player_id = :pid;"
    assert saved_sql.run_sql(spark, store, text, {"pid": 1}).first()["pts"] == 22
    bundled = saved_sql.run_saved_query(spark, store, str(saved_sql.SAVED_DIR / "season_scoring.sql"),
                                        {"first_season": "2023-24"}).collect()
    assert [(r["season"], r["games"], r["player_rows"]) for r in bundled] == [("2023-24", 2, 3)]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_picking_stat_rows_neither_sorts_nor_copies_the_games(spark, capsys):
    box = feed(spark, "player_box", [_box("0000000001", 1), _box("0000000001", 1, pts=12.0)])
    loaded = spark.createDataFrame([("0000000001", "2023-24")], "game_id STRING, season STRING")
    plan = _plan(ingest.load_player_stats(box, loaded), capsys)
    assert "SortAggregate" not in plan
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == 2  # box scores once, games once


def test_stub_players_come_from_lines_of_players_on_no_roster(spark, capsys):
    box = feed(spark, "player_box", [
        _box("0000000001", 1), _box("0000000002", 2, name="Not loaded"), _box("0000000001", 2, name="First", team=T2),
        _box("0000000001", 2, name="Later"), _box("0000000001", 3, minutes=None)])
    loaded = spark.createDataFrame([("0000000001", "2023-24")], "game_id STRING, season STRING")
    stubs = ingest.backfill_players(box, loaded, spark.createDataFrame([(1,)], "player_id BIGINT"))
    assert rows_of(stubs, "player_id", "player_name", "team_id") == [(2, "First", T2)]
    plan = _plan(stubs, capsys)
    assert plan.index("LeftAnti") > plan.index("ShuffledHashJoin")  # plans list the last step first


def test_many_box_lines_are_picked_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(selection, "ROWS_PER_TASK", 2)
    games = [f"{i:010d}" for i in range(40)]
    box = feed(spark, "player_box", [_box(g, 1, pts=pts) for pts in (10.0, 12.0) for g in games])
    stats = ingest.load_player_stats(box, spark.createDataFrame([(g, "2023-24") for g in games], "game_id STRING, season STRING"))
    assert rows_of(stats, "game_id", "points") == [(g, 10) for g in games]
    assert stats.rdd.getNumPartitions() == 40


def test_repeated_keys_are_found_among_many_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "ROWS_PER_TASK", 2)
    tables = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in CORE_TABLES[:5]}
    ids = [*range(30), 7, 7, 9, None, None]
    tables["teams"] = spark.createDataFrame([(i, "Team", None, None, None) for i in ids], TABLE_SCHEMAS["teams"])
    assert rows_of(check_constraints(tables)) == [
        ("teams", "teams.(team_id) not null", 2), ("teams", "teams.(team_id) unique", 5)]
