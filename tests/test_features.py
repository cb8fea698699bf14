"""Feature semantics: small series, no leakage, CSV hand-over."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.plans.features import engineer_features, features_csv_roundtrip
from courtline.schemas import PLAYER_GAMES_SCHEMA

D0 = dt.date(2024, 1, 1)


def _player_games(spark, rows):
    return spark.createDataFrame(rows, PLAYER_GAMES_SCHEMA)


def _row(pid, day, gid, pts, home=1, away=2, team=1, name="Ann"):
    from decimal import Decimal
    return (pid, name, gid, D0 + dt.timedelta(days=day), home, away, team, pts, Decimal("30.00"))


def test_small_series(spark):
    rows = [_row(1, d, f"{i:010d}", p) for i, (d, p) in enumerate(zip([0, 1, 4, 5, 8], [10, 20, 30, 20, 20]))]
    out = engineer_features(_player_games(spark, rows)).orderBy("game_date").collect()
    assert [(r["game_date"].day, r["rolling_10_avg"], r["days_rest"], r["is_back_to_back"], r["target_over"])
            for r in out] == [(6, 20.0, 1, 1, 0), (9, 20.0, 3, 0, 0)]


def test_frame_edges(spark):
    rows = [_row(1, d, f"{d:010d}", d + 1, home=1 if d % 2 else 3) for d in range(12)]
    last = engineer_features(_player_games(spark, rows)).orderBy(F.col("game_date").desc()).first()
    assert (last["rolling_10_avg"], last["season_avg_so_far"], last["hot_cold_diff"], last["target_over"]) == (6.5, 6.0, 0.5, 1)


def test_no_leakage(spark):
    base = [_row(p, d, f"{p}{d:09d}", (d * 7 + p) % 31) for p in (1, 2) for d in range(0, 40, 2)]
    changed = [r if r[2] != "1000000020" else r[:7] + (99,) + r[8:] for r in base]
    a = {r["game_id"]: r for r in engineer_features(_player_games(spark, base)).collect()}
    b = {r["game_id"]: r for r in engineer_features(_player_games(spark, changed)).collect()}
    feats = ["rolling_10_avg", "season_avg_so_far", "is_home", "days_rest", "is_back_to_back", "hot_cold_diff"]
    for gid, ra in a.items():
        if ra["player_id"] == 1 and ra["game_date"] <= D0 + dt.timedelta(days=20):
            assert [ra[f] for f in feats] == [b[gid][f] for f in feats], gid
    changed_later = [gid for gid in a if a[gid]["player_id"] == 1 and a[gid]["game_date"] > D0 + dt.timedelta(days=20)
                     and a[gid]["rolling_10_avg"] != b[gid]["rolling_10_avg"]]
    assert changed_later


def test_csv_roundtrip_keeps_everything(spark, scratch):
    # Made-up names with commas, quotes, line breaks, accents and an empty string.
    names = ['Smith, "Jr."', "Zoë Ærø", "two\nlines", "", "plain"]
    rows = [_row(i, d, f"00{i:08d}", d + i, name=n) for i, n in enumerate(names) for d in range(6)]
    feats = engineer_features(_player_games(spark, rows))
    back = features_csv_roundtrip(spark, feats, f"{scratch}/features_csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feats.collect()))
    assert back.schema == feats.schema or [f.dataType for f in back.schema] == [f.dataType for f in feats.schema]
