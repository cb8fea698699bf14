"""Incremental merges end where a whole-feed load ends (rows are made up for the tests)."""

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from small_tables import rows_of
from courtline.plans import incremental, season
from courtline.sources.store import Store
from test_ingest import _small_feeds

TABLES = ("teams", "players", "games", "player_game_stats", "team_game_stats")


def _spread_over_days(spark, feeds):
    """Give every delivery a fetch day: feed_seq k arrives on day k (repeats share a day)."""
    out = {}
    for kind, df in feeds.items():
        out[kind] = df.withColumn("fetched_at", F.timestamp_seconds(F.lit(1704067200) + F.col("feed_seq") * 86400))
    return out


def _snapshot(store):
    return {t: rows_of(store.read(t)) for t in TABLES} | {"outcomes": rows_of(season.game_outcomes(store))}


@pytest.fixture(scope="module")
def feeds(spark):
    return _spread_over_days(spark, _small_feeds(spark))


@pytest.fixture(scope="module")
def whole(spark, feeds):
    """What one load of all the feeds stores."""
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    season.season_load(spark, feeds, store)
    return _snapshot(store)


def test_merges_of_some_days_equal_one_load(spark, scratch, feeds, whole):
    inc = Store(spark, f"{scratch}/inc")
    incremental.replay_feeds(spark, inc, feeds, merges=3)
    assert _snapshot(inc) == whole

    # Applying the last day again changes nothing.
    days = incremental.batch_dates(feeds)
    incremental.merge_batch(spark, inc, incremental.day_batch(feeds, days[-1], days[-1]))
    assert _snapshot(inc) == whole


def test_replay_of_a_real_feed_folder(spark, scratch, data_dir):
    from courtline.schemas import LOAD_FEEDS
    from courtline.sources.feeds import read_feeds
    feeds = read_feeds(spark, f"{data_dir}/sf0.001", LOAD_FEEDS)
    whole = Store(spark, f"{scratch}/w")
    season.season_load(spark, feeds, whole)
    inc = Store(spark, f"{scratch}/i")
    incremental.replay_feeds(spark, inc, feeds, merges=2)
    assert _snapshot(inc) == _snapshot(whole)
    from courtline.plans import analytics
    expected = analytics.season_averages_rollup(analytics.star_join(
        whole.read("player_game_stats"), whole.read("players"), whole.read("games")))
    assert rows_of(inc.read("player_season_averages")) == rows_of(expected)


def _day(d):
    return dt.datetime(2024, 1, d, 12, 0, 0)


def test_stub_players_follow_their_games_across_merges(spark, scratch):
    from small_tables import feed

    # Made-up feeds: player 20 is a stub who later appears on a roster; player
    # 21 plays only in game 2, which a late malformed-minutes row rejects.
    g1, g2 = "0020000001", "0020000002"
    feeds = {
        "team_list": feed(spark, "team_list", [
            {"id": 1, "full_name": "One", "abbreviation": "ONE", "league_id": "00", "fetched_at": _day(1)},
            {"id": 2, "full_name": "Two", "abbreviation": "TWO", "league_id": "00", "fetched_at": _day(1)},
        ]),
        "rosters": feed(spark, "rosters", [
            {"PLAYER_ID": 10, "PLAYER": "Ten", "WEIGHT": "", "BIRTH_DATE": "", "team_id": 1, "season": "2023-24",
             "fetched_at": _day(1)},
            {"PLAYER_ID": 20, "PLAYER": "Twenty", "WEIGHT": "", "BIRTH_DATE": "", "team_id": 2,
             "season": "2023-24", "fetched_at": _day(4)},
        ]),
        "game_list": feed(spark, "game_list", [
            {"GAME_ID": g, "GAME_DATE": date, "MATCHUP": m, "TEAM_ID": t, "PTS": 100, "season": "2023-24",
             "league_id": "00", "fetched_at": _day(2)}
            for g, date in ((g1, "2024-01-02"), (g2, "2024-01-03"))
            for m, t in (("ONE vs. TWO", 1), ("TWO @ ONE", 2))
        ]),
        "player_box": feed(spark, "player_box", [
            {"game_id": g1, "PLAYER_ID": 10, "PLAYER_NAME": "Ten", "TEAM_ID": 1, "MIN": "10:00", "PTS": 5.0,
             "fetched_at": _day(2)},
            {"game_id": g1, "PLAYER_ID": 20, "PLAYER_NAME": "twenty ", "TEAM_ID": 2, "MIN": "5:00", "PTS": 3.0,
             "fetched_at": _day(2)},
            {"game_id": g2, "PLAYER_ID": 21, "PLAYER_NAME": "Guest", "TEAM_ID": 2, "MIN": "7:30", "PTS": 2.0,
             "fetched_at": _day(3)},
            {"game_id": g2, "PLAYER_ID": 10, "PLAYER_NAME": "Ten", "TEAM_ID": 1, "MIN": "abc", "PTS": 1.0,
             "fetched_at": _day(5)},
        ]),
        "team_box": feed(spark, "team_box", []),
    }
    inc = Store(spark, f"{scratch}/stubs")
    for first, last, players in (
            (1, 3, [(10, "Ten"), (20, "twenty "), (21, "Guest")]), (4, 4, [(10, "Ten"), (20, "Twenty"), (21, "Guest")]),
            (5, 5, [(10, "Ten"), (20, "Twenty")])):
        incremental.merge_batch(spark, inc, incremental.day_batch(feeds, dt.date(2024, 1, first), dt.date(2024, 1, last)))
        assert rows_of(inc.read("players"), "player_id", "player_name") == players
    whole = Store(spark, f"{scratch}/stubs-whole")
    season.season_load(spark, feeds, whole)
    assert _snapshot(inc) == _snapshot(whole)


def test_smaller_blocks_give_the_same_tables(spark, scratch, feeds, whole):
    import os

    from courtline.schemas import BLOCK_DIGITS_CONF

    spark.conf.set(BLOCK_DIGITS_CONF, "0")
    try:
        inc = Store(spark, f"{scratch}/single")
        incremental.replay_feeds(spark, inc, feeds, merges=2)
    finally:
        spark.conf.unset(BLOCK_DIGITS_CONF)
    assert {"block=b0000000001", "block=b0000000002"} <= set(os.listdir(inc.path("player_game_stats")))
    assert _snapshot(inc) == whole


def test_a_merge_leaves_other_blocks_alone(spark, scratch, feeds):
    import os

    def files(store):
        root = store.path("player_game_stats")
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("block=")}

    later = {k: df.where("false") for k, df in feeds.items()}
    for kind, column in (("game_list", "GAME_ID"), ("player_box", "game_id"), ("team_box", "game_id")):
        later[kind] = feeds[kind].withColumns({
            column: F.concat(F.lit("9"), F.substring(column, 2, 9)), "feed_seq": F.col("feed_seq") + 1000})
    store = Store(spark, f"{scratch}/blocks")
    incremental.merge_batch(spark, store, feeds)
    before = files(store)
    assert incremental.merge_batch(spark, store, later) == ["b9000000"]
    after = files(store)
    assert len(before) == 1 and after.items() > before.items()


def test_a_stopped_merge_is_finished_by_the_next(spark, scratch, monkeypatch, feeds, whole):
    """Stops before the first write, before the fifth and so on; then the merge is called again with all rows landed so far."""
    days = incremental.batch_dates(feeds)
    store = Store(spark, f"{scratch}/stopped")
    incremental.merge_batch(spark, store, incremental.day_batch(feeds, days[0], days[1]))
    writer, left = Store._writer, 0

    def stopping(self, *args):
        nonlocal left
        if not left:
            raise InterruptedError
        left -= 1
        return writer(self, *args)

    monkeypatch.setattr(Store, "_writer", stopping)
    for done in itertools.count(0, 4):
        left = done
        try:
            incremental.merge_new_rows(spark, store, feeds)
            break
        except InterruptedError:
            pass
    assert done >= 12 and _snapshot(store) == whole


def test_new_rows_are_merged_once_and_reported(spark, scratch, feeds, whole):
    days = incremental.batch_dates(feeds)
    store = Store(spark, f"{scratch}/growing")
    first = incremental.merge_new_rows(spark, store, incremental.day_batch(feeds, days[0], days[2])).collect()
    assert all(r.inserted == store.read(r.table_name).count() and not r.updated and not r.deleted for r in first)
    old = {t: store.read(t).count() for t in TABLES}
    for r in incremental.merge_new_rows(spark, store, feeds).collect():
        assert r.unchanged + r.updated + r.deleted == old[r.table_name]
        assert r.unchanged + r.updated + r.inserted == store.read(r.table_name).count()
    assert _snapshot(store) == whole
    again = incremental.merge_new_rows(spark, store, feeds).collect()
    assert all((r.inserted, r.updated, r.deleted) == (0, 0, 0) for r in again)


def test_landed_rows_are_compared_with_the_received_ones_once(spark, scratch, monkeypatch, feeds):
    find, found = incremental.touched_blocks, []
    monkeypatch.setattr(incremental, "touched_blocks", lambda *args: found.append(find(*args)) or found[-1])
    incremental.merge_new_rows(spark, Store(spark, f"{scratch}/once"), feeds)
    assert found == [["b0000000"]]


def test_a_large_first_batch_gets_fewer_and_larger_blocks(spark, scratch):
    ids = spark.range(0, 5_000_000, 1000).select(F.lpad(F.col("id").cast("string"), 10, "0").alias("game_id"))
    store = Store(spark, f"{scratch}/large")
    blocks = store.blocks("games", ids)
    assert len(blocks) == 50
    # Later rows, also after a restart, fall into blocks of the same size.
    assert Store(spark, store.root).blocks("games", ids.where("game_id < '0000200000'")) == blocks[:2]


def test_a_season_load_writes_plain_files(spark, scratch, feeds):
    import os

    store = Store(spark, f"{scratch}/plain")
    season.season_load(spark, feeds, store)
    for table in ("games", "player_game_stats", "team_game_stats", "game_decisions"):
        assert not [d for d in os.listdir(store.path(table)) if d.startswith("block=")], table


def test_games_without_player_lines_write_no_player_tables(spark, scratch):
    feeds = _small_feeds(spark)
    store = Store(spark, f"{scratch}/listed")
    incremental.merge_batch(spark, store, {kind: feeds[kind] for kind in ("team_list", "rosters", "game_list", "team_box")})
    assert store.read("game_decisions").count() == feeds["game_list"].select("GAME_ID").distinct().count()
    for name in ("games", "player_game_stats", "team_game_stats", incremental.TOTALS):
        assert store.read(name).inputFiles() == [], name
