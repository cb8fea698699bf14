"""Streamed box scores end where a whole-feed load ends, across a crash and restart.

The feed rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from small_tables import rows_of
from courtline.plans import analytics, features, profiles, season
from courtline.sources.store import Store
from courtline.streaming import box_streams
from test_ingest import _small_feeds


def test_stream_with_restart_equals_whole_load(spark, scratch):
    feeds = _small_feeds(spark)
    whole = Store(spark, f"{scratch}/whole")
    season.season_load(spark, feeds, whole)

    store = Store(spark, f"{scratch}/stream")
    box_streams.load_dimensions(spark, store, feeds["team_list"], feeds["rosters"])
    paths = {}
    for kind in box_streams.STREAM_FEEDS:
        path = f"{scratch}/landing/{kind}"
        feeds[kind].repartition(2 if kind == "player_box" else 1, "feed_seq").write.parquet(path)
        paths[kind] = path
    calls = []

    def crash_once(kind, batch_id):
        calls.append((kind, batch_id))
        if kind == "player_box" and batch_id == 1 and ("crashed", 1) not in calls:
            calls.append(("crashed", 1))
            raise RuntimeError("simulated stop")

    with pytest.raises(Exception):
        box_streams.run_streams(spark, store, paths, f"{scratch}/checkpoints", on_batch=crash_once,
                                max_files_per_trigger=1)
    box_streams.run_streams(spark, store, paths, f"{scratch}/checkpoints", on_batch=crash_once,
                            max_files_per_trigger=1)

    for table in ("players", "games", "player_game_stats", "team_game_stats", "game_decisions"):
        assert rows_of(store.read(table)) == rows_of(whole.read(table)), table
    joined = analytics.star_join(whole.read("player_game_stats"), whole.read("players"), whole.read("games"))
    assert rows_of(box_streams.board(store)) == rows_of(analytics.hot_cold_players(joined))
    assert rows_of(box_streams.form(store)) == rows_of(profiles.player_form_summary(joined, whole.read("players")))
    assert rows_of(box_streams.feature_rows(store)) == rows_of(
        features.engineer_features(features.build_player_games(joined)))
