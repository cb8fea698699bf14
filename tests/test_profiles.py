"""Player views, CSV hand-over and stat ids on small made-up rows."""

import datetime as dt

from courtline.plans import ingest, profiles
from small_tables import feed, rows_of

D0 = dt.date(2024, 1, 1)


def _joined(spark, rows):
    return spark.createDataFrame(
        [(f"g{i}", pid, name, D0 + dt.timedelta(days=i), pts) for i, (pid, name, pts) in enumerate(rows)],
        "game_id STRING, player_id BIGINT, player_name STRING, game_date DATE, points INT",
    ).selectExpr("*", "1 AS rebounds", "2 AS assists")


def test_one_named_player(spark):
    joined = _joined(spark, [(1, "Ann", 10), (2, "ann", 4), (1, "Ann", 20)])
    assert rows_of(profiles.player_game_log(joined, "Ann"), "game_id", "points") == [("g0", 10), ("g2", 20)]
    assert rows_of(profiles.player_timeline(joined, "Ann"), "game_id", "rolling_10_avg", "season_avg") == [
        ("g0", 10.0, 15.0), ("g2", 15.0, 15.0)]
    assert profiles.player_game_log(joined, "Nobody").count() == 0


def test_pattern_ignores_case_of_all_letters(spark):
    directory = feed(spark, "player_directory", [{"id": 7, "full_name": "Élan ÖZIL", "is_active": True}, {"id": 9, "full_name": "élan özil", "is_active": True}])
    log = feed(spark, "player_log", [
        {"player_id": 7, "season": "2023-24", "Game_ID": f"g{i}", "GAME_DATE": f"JAN 0{i}, 2024", "MATCHUP": "A @ B", "PTS": i} for i in range(1, 8)])
    got = profiles.find_player_games(directory, log, "élan özil").collect()
    assert [r.game_id for r in got] == ["g7", "g6", "g5", "g4", "g3"]
    assert profiles.find_player_games(directory, log, "nobody").count() == 0


def test_a_gap_of_exactly_two_is_normal(spark):
    # Season mean 14.1 over 20 games, last-ten mean 16.1.
    points = [12] * 9 + [13] + [16] * 9 + [17]
    joined = _joined(spark, [(1, "Ann", p) for p in points])
    players = spark.createDataFrame([(1, "Ann")], "player_id BIGINT, player_name STRING")
    (row,) = profiles.player_form_summary(joined, players).collect()
    assert (row.season_avg, row.last_10_avg, row.status) == (14.1, 16.1, "NORMAL")


def test_stat_ids_do_not_change_when_players_arrive_late(spark):
    games = spark.createDataFrame([("0020000001", "2023-24", "2024-01")], "game_id STRING, season STRING, period STRING")
    box = lambda ids: feed(spark, "player_box", [
        {"game_id": "0020000001", "PLAYER_ID": i, "PLAYER_NAME": "x", "TEAM_ID": 1, "MIN": "1:00"} for i in ids])
    early = dict(rows_of(ingest.load_player_stats(box([9, 3]), games), "player_id", "stat_id"))
    late = dict(rows_of(ingest.load_player_stats(box([9, 3, 5]), games), "player_id", "stat_id"))
    assert early.items() <= late.items() and len(set(late.values())) == 3
