"""Model metrics on fixed scores, and the fit against a NumPy Newton solver."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.plans import model
from courtline.schemas import FEATURE_COLUMNS


def _scored(spark):
    rows = [(1, "a", 0, 0.1, 0), (2, "b", 0, 0.6, 1), (3, "c", 1, 0.6, 1), (4, "d", 1, 0.9, 1)]
    return spark.createDataFrame(rows, "player_id BIGINT, game_id STRING, label INT, probability DOUBLE, prediction INT")


def test_metrics_on_fixed_scores(spark):
    s = _scored(spark)
    assert model.accuracy(s).first()["accuracy"] == 0.75
    assert abs(model.roc_auc_value(s) - 0.875) < 1e-12
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in model.confusion_matrix(s).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    report = {r["class_name"]: r for r in model.classification_report(s).collect()}
    assert abs(report["1"]["f1"] - 0.8) < 1e-12
    assert report["0"]["precision"] == 1.0 and report["0"]["recall"] == 0.5
    assert report["macro avg"]["support"] == 4


def test_auc_is_null_without_both_labels(spark):
    s = _scored(spark).where(F.col("label") == 1)
    assert model.roc_auc_value(s) is None


def _newton(x, y, iters=50):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_fit_matches_newton_and_reloads(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    coefs = {r["feature"]: r["coefficient"] for r in jobs.fit_over_model(spark, folder).collect()}
    train = jobs.Season(spark, folder).train().select(*FEATURE_COLUMNS, "target_over").toPandas()
    w = _newton(train[list(FEATURE_COLUMNS)].to_numpy(float), train["target_over"].to_numpy(float))
    for i, name in enumerate(FEATURE_COLUMNS):
        assert abs(coefs[name] - w[i]) < 1e-4, name
    assert abs(coefs["intercept"] - w[-1]) < 1e-4
    assert abs(coefs["hot_cold_diff"] - (coefs["rolling_10_avg"] - coefs["season_avg_so_far"])) < 1e-4
    reloaded = {r["feature"]: r["coefficient"] for r in jobs.save_model(spark, folder).collect()}
    assert reloaded == coefs


def test_split_example(spark):
    import datetime as dt
    rows = [(dt.date(2024, 1, d),) for d in (1, 2, 5, 10)]
    df = spark.createDataFrame(rows, "game_date DATE")
    r = model.chronological_split(df).first()
    assert (r["cutoff_date"], r["train_rows"], r["test_rows"]) == (dt.date(2024, 1, 7), 3, 1)


def test_reloaded_model_scores_the_same(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    s = jobs.Season(spark, folder)
    fitted = s.model()
    reloaded = model.save_model(fitted, f"{scratch}/model")
    a = sorted(map(tuple, model.score(fitted, s.test()).collect()))
    b = sorted(map(tuple, model.score(reloaded, s.test()).collect()))
    assert a == b and a


def test_expression_scores_equal_mllib_transform(spark, data_dir):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import Observation

    folder = f"{data_dir}/sf0.001"
    s = jobs.Season(spark, folder)
    fitted = s.model()
    ours = {(r["player_id"], r["game_id"]): r["probability"] for r in model.score(fitted, s.test()).collect()}
    mllib = fitted.transform(model._labelled(s.test())).select(
        "player_id", "game_id", vector_to_array("probability")[1].alias("p"))
    theirs = {(r["player_id"], r["game_id"]): r["p"] for r in mllib.collect()}
    assert ours.keys() == theirs.keys() and ours
    assert max(abs(ours[k] - theirs[k]) for k in ours) < 1e-12
    # Observed metrics in the same session must not stop scoring.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert model.score(fitted, s.test()).count() == len(ours)


def test_months_fitted_together_equal_models_fitted_one_by_one(spark):
    """Features and labels are made up for the test."""
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 120, 3000)]
    x = rng.normal(size=(3000, len(FEATURE_COLUMNS))) * [4, 4, 1, 9, 1, 2]
    y = (rng.random(3000) < 1 / (1 + np.exp(-0.3 * x[:, 0] + 0.2 * x[:, 3]))).astype(int)
    rows = spark.createDataFrame(
        [(f"g{i}", i, d.replace(day=1), int(t), *map(float, v)) for i, (d, t, v) in enumerate(zip(days, y, x))],
        "game_id STRING, player_id BIGINT, month DATE, target_over INT, " + ", ".join(f"{c} DOUBLE" for c in FEATURE_COLUMNS))
    months = [dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    for month, fitted in zip(months, model.fit_by_month(rows, months)):
        train, test = rows.where(F.col("month") < month), rows.where(F.col("month") == month)
        alone = model.fit_over_model(train)
        assert np.allclose(fitted, [*alone.stages[-1].coefficients, alone.stages[-1].intercept], atol=1e-5)
        scored = model.score(alone, test).withColumn("month", F.lit(month))
        quality = model.monthly_quality(scored).first()
        assert quality["roc_auc"] == pytest.approx(model.roc_auc_value(scored))
        assert quality["accuracy"] == pytest.approx(model.accuracy(scored).first()["accuracy"])
