"""Question semantics on small made-up star-join rows."""

import datetime as dt
from decimal import Decimal

from courtline.plans import analytics, profiles

D0 = dt.date(2024, 1, 1)
SCHEMA = ("game_id STRING, player_id BIGINT, player_name STRING, team_id BIGINT, game_date DATE, season STRING, "
          "home_team_id BIGINT, away_team_id BIGINT, minutes_played DECIMAL(6,2), points INT, rebounds INT, assists INT")


def _row(gid, pid, name, day, pts, home=True, team=1, other=2):
    h, a = (team, other) if home else (other, team)
    return (gid, pid, name, team, D0 + dt.timedelta(days=day), "2023-24", h, a, Decimal("20.00"), pts, 1, 1)


def test_home_only_player_tops_the_split(spark):
    rows = [_row(f"a{i}", 1, "Home Only", i, 10) for i in range(50)]
    rows += [_row(f"b{i}", 2, "Both", i, 30 if i % 2 else 5, home=bool(i % 2)) for i in range(50)]
    rows += [_row(f"c{i}", 3, "Few", i, 10) for i in range(49)]
    out = analytics.home_away_splits(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    assert [(r["player_name"], r["avg_points_away"]) for r in out] == [("Home Only", None), ("Both", 5.0)]


def test_namesakes_merge_by_name_but_not_in_form(spark):
    rows = [_row(f"a{i}", 1, "Same Name", i, 10) for i in range(25)]
    rows += [_row(f"b{i}", 2, "Same Name", i, 20) for i in range(25)]
    joined = spark.createDataFrame(rows, SCHEMA)
    split = analytics.home_away_all_players(joined).collect()
    assert [(r["player_name"], r["total_games"]) for r in split] == [("Same Name", 50)]
    players = spark.createDataFrame([(1, "Same Name"), (2, "Same Name")], "player_id BIGINT, player_name STRING")
    assert profiles.player_form_summary(joined, players).count() == 2


def test_form_status_thresholds(spark):
    # Ten older games at 10 points, then ten recent games chosen so last-10 minus season is the target.
    cases = {1: 4.0, 2: 5.0, 3: -4.0, 4: -5.0}
    rows = []
    for pid, gap in cases.items():
        rows += [_row(f"{pid}o{i}", pid, f"P{pid}", i, 20) for i in range(10)]
        rows += [_row(f"{pid}n{i}", pid, f"P{pid}", 20 + i, int(20 + 2 * gap)) for i in range(10)]
    joined = spark.createDataFrame(rows, SCHEMA)
    players = spark.createDataFrame([(p, f"P{p}") for p in cases], "player_id BIGINT, player_name STRING")
    got = {r["player_id"]: (r["diff"], r["status"]) for r in profiles.player_form_summary(joined, players).collect()}
    assert got == {1: (4.0, "HOT"), 2: (5.0, "HOT"), 3: (-4.0, "COLD"), 4: (-5.0, "COLD")}
    rows = [_row(f"x{i}", 9, "P9", i, 20) for i in range(10)] + [_row(f"y{i}", 9, "P9", 20 + i, 24) for i in range(10)]
    edge = profiles.player_form_summary(spark.createDataFrame(rows, SCHEMA),
                                        spark.createDataFrame([(9, "P9")], "player_id BIGINT, player_name STRING"))
    assert [(r["diff"], r["status"]) for r in edge.collect()] == [(2.0, "NORMAL")]


def test_hot_board_ties_go_by_name_and_latest_date_only(spark):
    rows = []
    for k, name in enumerate(["K", "J", "I", "H", "G", "F", "E", "D", "C", "B", "A"]):
        rows += [_row(f"{name}{i}", 100 + k, name, i, 10) for i in range(5)]
    rows += [_row(f"Z{i}", 999, "Zed Hot", i, 50 if i == 3 else 1) for i in range(4)]  # misses the last date
    out = analytics.hot_cold_players(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    assert [r["player_name"] for r in out] == ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J"]


def test_rest_gaps(spark):
    rows = [_row("g1", 1, "R", 0, 10), _row("g2", 1, "R", 0, 20), _row("g3", 1, "R", 1, 30), _row("g4", 1, "R", 3, 40)]
    r = analytics.rest_split_all_players(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r["back_to_back_games"], r["rested_games"], r["avg_points_back_to_back"], r["avg_points_with_rest"]) == (1, 1, 30.0, 40.0)


def test_star_join_never_sends_all_games_to_every_machine(spark, capsys):
    stats = spark.createDataFrame([("g1", 1, 10.0, 5, 1, 1)], "game_id STRING, player_id BIGINT, minutes_played DOUBLE, points INT, rebounds INT, assists INT")
    players = spark.createDataFrame([(1, "A", 10)], "player_id BIGINT, player_name STRING, team_id BIGINT")
    games = spark.createDataFrame([("g1", None, "2023-24", 10, 20)], "game_id STRING, game_date DATE, season STRING, home_team_id BIGINT, away_team_id BIGINT")
    analytics.star_join(stats, players, games).explain()
    assert "ShuffledHashJoin [game_id" in capsys.readouterr().out
