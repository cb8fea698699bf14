import datetime as dt
import random

from pyspark.sql import functions as F

from courtline.operators.windows import (
    CHUNK_DAYS_CONF, HOT_ROWS_CONF, OUTPUTS, chunked_sequence_stats, plain_sequence_stats, sequence_stats,
)

D0 = dt.date(2024, 1, 1)


def _series(spark, points, days):
    rows = [(1, D0 + dt.timedelta(days=d), f"g{i:03d}", p) for i, (p, d) in enumerate(zip(points, days))]
    return spark.createDataFrame(rows, "pid BIGINT, d DATE, gid STRING, v INT")


def test_frames_on_a_short_series(spark):
    df = _series(spark, [10, 20, 30, 20, 20], [0, 1, 4, 5, 8])
    out = plain_sequence_stats(df, "pid", ["d", "gid"], "v", "d").orderBy("d").collect()
    trailing = [r["_trail_sum"] / r["_trail_n"] for r in out]
    assert trailing == [10, 15, 20, 20, 20]
    assert all(r["_total_sum"] / r["_total_n"] == 20 for r in out)
    prior = [r["_prior_n_sum"] / r["_prior_n_n"] if r["_prior_n_n"] >= 3 else None for r in out]
    assert prior == [None, None, None, 20, 20]
    gaps = [(r["d"] - r["_prev_date"]).days if r["_prev_date"] else None for r in out]
    assert gaps == [None, 1, 3, 1, 3]
    assert [r["_is_last"] for r in out] == [False, False, False, False, True]


def test_frame_edges(spark):
    df = _series(spark, list(range(1, 13)), list(range(12)))
    last = plain_sequence_stats(df, "pid", ["d", "gid"], "v", "d").orderBy(F.col("d").desc()).first()
    assert last["_trail_sum"] / last["_trail_n"] == 7.5
    assert last["_total_sum"] / last["_total_n"] == 6.5
    assert last["_prior_n_sum"] / last["_prior_n_n"] == 6.5
    assert last["_before_sum"] / last["_before_n"] == 6


def _random_rows(seed, entities, max_rows):
    rnd = random.Random(seed)
    rows = []
    for e in range(entities):
        n = rnd.randint(1, max_rows)
        for i in range(n):
            # Several rows can share a date; the game id breaks the tie.
            rows.append((e, D0 + dt.timedelta(days=rnd.randint(0, 40)), f"g{rnd.randint(0, 10**6):07d}-{i}",
                         None if rnd.random() < 0.05 else rnd.randint(0, 40)))
    return rows


def _as_set(df):
    cols = ["pid", "gid", *OUTPUTS]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_chunked_frames_equal_plain_windows(spark):
    df = spark.createDataFrame(_random_rows(7, 6, 60), "pid BIGINT, d DATE, gid STRING, v INT")
    plain = _as_set(plain_sequence_stats(df, "pid", ["d", "gid"], "v", "d"))
    # Many small chunks, so frames and halos cross several chunk boundaries.
    for days in (1, 3, 17, 400):
        chunked = _as_set(chunked_sequence_stats(df, "pid", ["d", "gid"], "v", "d", days))
        assert chunked == plain, days


def test_many_rows_with_further_columns_agree(spark):
    """Columns that only some branches of the plan read must not change which chunk a row is in."""
    rows = spark.range(200_000).selectExpr(
        "id % 3 pid", "date_add(DATE'2023-01-01', CAST(pmod(xxhash64(id), 900) AS INT)) d", "CAST(id AS STRING) gid",
        "CAST(pmod(hash(id), 41) AS INT) v", "CONCAT('name ', id) extra").repartition(8)
    chunked = chunked_sequence_stats(rows, "pid", ["d", "gid"], "v", "d", 30)
    plain = plain_sequence_stats(rows, "pid", ["d", "gid"], "v", "d")
    assert chunked.count() == 200_000
    assert chunked.select(*plain.columns).exceptAll(plain).count() == 0


def test_hot_entities_are_split_and_agree(spark):
    rows = _random_rows(11, 5, 20) + [(99, D0 + dt.timedelta(days=i % 30), f"h{i:05d}", i % 17) for i in range(400)]
    df = spark.createDataFrame(rows, "pid BIGINT, d DATE, gid STRING, v INT")
    plain = _as_set(plain_sequence_stats(df, "pid", ["d", "gid"], "v", "d"))
    spark.conf.set(HOT_ROWS_CONF, "100")
    spark.conf.set(CHUNK_DAYS_CONF, "3")
    try:
        split = sequence_stats(df, "pid", ["d", "gid"], "v", "d")
        assert "_chunk" in split._jdf.queryExecution().executedPlan().toString()
        assert _as_set(split) == plain
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
        spark.conf.unset(CHUNK_DAYS_CONF)
