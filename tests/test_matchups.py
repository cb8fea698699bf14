"""Stints, score checks and model comparisons on small rows that are made up for the tests."""

import datetime as dt

from small_tables import rows_of
from courtline import jobs
from courtline.plans import matchups, model


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f"{i:010d}", dt.date(2024, 1, 1) + dt.timedelta(days=d), p, t, pts) for i, (d, p, t, pts) in enumerate(rows)],
        "game_id STRING, game_date DATE, player_id BIGINT, team_id BIGINT, points INT")


def test_stints_go_on_over_weeks_and_return_to_a_team(spark):
    lines = _lines(spark, [
        (0, 1, 10, 4), (1, 1, 10, 6), (9, 1, 10, 2), (40, 1, 20, 1), (41, 1, 10, 3), (41, 1, 20, 5), (90, 1, 20, 7),
        (5, 2, 10, 8), (5, None, 20, 1)])
    got = rows_of(matchups.player_team_stints(lines).where("player_id = 1"), "stint", "team_id", "games", "avg_points")
    assert got == [(1, 10, 3, 4.0), (2, 20, 1, 1.0), (3, 10, 1, 3.0), (4, 20, 2, 6.0)]
    assert matchups.player_team_stints(lines).count() == 6


def test_points_allowed_need_three_earlier_games_on_other_dates(spark):
    games = spark.createDataFrame(
        [(str(i), dt.date(2024, 1, d), 1, 2, 100 + i, 90 + i) for i, d in enumerate((1, 1, 2, 3, 3))],
        "game_id STRING, game_date DATE, home_team_id BIGINT, away_team_id BIGINT, home_score INT, away_score INT")
    got = {(r.team_id, r.game_date.day): r.allowed for r in matchups.points_allowed(games).collect()}
    assert got == {(1, 1): None, (1, 2): None, (1, 3): 91.0, (2, 1): None, (2, 2): None, (2, 3): 101.0}


def test_backtest_trains_on_earlier_months_only(spark):
    def rows(month, labels):
        return [(i, f"{month}-{i}", dt.date(2024, month, 1 + i % 28), 10.0 + i % 3, 10.0, i % 2, 2, 0, float(i % 3), y)
                for i, y in enumerate(labels)]
    schema = ("player_id BIGINT, game_id STRING, game_date DATE, rolling_10_avg DOUBLE, season_avg_so_far DOUBLE, "
              "is_home INT, days_rest INT, is_back_to_back INT, hot_cold_diff DOUBLE, target_over INT")
    first = rows(1, [0] * 10) + rows(2, [0, 1] * 10) + rows(3, [1, 1, 0] * 5)
    before = rows_of(model.walk_forward_backtest(spark, spark.createDataFrame(first, schema)))
    assert [(r[0].month, r[1], r[2]) for r in before] == [(3, 30, 15)]
    later = first + rows(4, [1] * 6)
    after = rows_of(model.walk_forward_backtest(spark, spark.createDataFrame(later, schema)))
    assert after[0] == before[0] and after[1][-1] is None and after[1][-2] == 0.0


def test_one_league_season_holds_its_own_games_and_teams(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.load_league_season(spark, folder, season="2022-23")
    whole = jobs.star_join(spark, folder).where("season = '2022-23'")
    assert {r.season for r in got.select("season").distinct().collect()} == {"2022-23"}
    league = spark.read.parquet(f"{folder}/game_list.parquet").where("league_id = '00'").selectExpr("GAME_ID game_id").distinct()
    assert rows_of(got, "game_id", "player_id", "points") == rows_of(
        whole.join(league, "game_id", "left_semi"), "game_id", "player_id", "points")
    assert jobs.load_league_season(spark, folder, league_id="none").count() == 0
