from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from courtline.functions.dates import parse_feed_date
from courtline.functions.minutes import minutes_malformed, parse_minutes
from courtline.functions.numbers import round_mean_difference_1, round_ratio_1, zero_fill_int


def test_parse_minutes_cases(spark):
    cases = [
        ("16:19", Decimal("16.32"), False),
        ("0:30", Decimal("0.50"), False),
        ("12", Decimal("12.00"), False),
        (" 7 ", Decimal("7.00"), False),
        ("12.345", Decimal("12.35"), False),
        ("", None, False),
        ("1:2:3", None, True),
        ("16.000000:19", None, True),
        ("abc", None, True),
        ("played a lot", None, True),
        ("1e3", None, True),
        (None, None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "m STRING")
    got = df.select("m", parse_minutes(F.col("m")).alias("v"), minutes_malformed(F.col("m")).alias("bad")).collect()
    by_text = {r["m"]: (r["v"], r["bad"]) for r in got}
    for text, value, bad in cases:
        assert by_text[text][0] == value, text
        assert bool(by_text[text][1]) == bad, text


def test_exact_rounding_of_mean_differences(spark):
    # 101/10 - 201/20 = 0.05 exactly: half away from zero gives 0.1, and -0.1 the other way.
    df = spark.createDataFrame([(101, 10, 201, 20)], "s1 BIGINT, n1 BIGINT, s2 BIGINT, n2 BIGINT")
    r = df.select(
        round_mean_difference_1(F.col("s1"), F.col("n1"), F.col("s2"), F.col("n2")).alias("a"),
        round_mean_difference_1(F.col("s2"), F.col("n2"), F.col("s1"), F.col("n1")).alias("b"),
        round_ratio_1(F.lit(201), F.lit(20)).alias("c"),
        round_ratio_1(F.lit(-201), F.lit(20)).alias("d"),
        round_ratio_1(F.lit(5), F.lit(0)).alias("e"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["d"], r["e"]) == (0.1, -0.1, 10.1, -10.1, None)


def test_feed_dates(spark):
    df = spark.createDataFrame([("APR 14, 2024",), ("apr 14, 2024",), ("2024-04-14",), ("FEB 30, 2024",),
                                ("2024-4-14",), ("",)], "s STRING")
    got = [r[0] for r in df.select(parse_feed_date(F.col("s"))).collect()]
    import datetime as dt
    d = dt.date(2024, 4, 14)
    assert got == [d, d, d, None, None, None]


def test_zero_fill(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (7.0,)], "x DOUBLE")
    assert [r[0] for r in df.select(zero_fill_int(F.col("x"))).collect()] == [0, 0, 7]


def test_minutes_of_the_usual_form_round_exactly(spark):
    texts = [f"{m}:{s:02d}" for m in (0, 7, 48, 999) for s in range(100)]
    got = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", parse_minutes(F.col("t")).alias("m"), minutes_malformed(F.col("t")).alias("bad"))
    for r in got.collect():
        m, s = map(int, r.t.split(":"))
        assert r.m == (Decimal(m) + Decimal(s) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP) and not r.bad
