"""The over/under classifier: chronological split, MLlib fit, scoring and metrics.

The fit is MLlib's logistic regression: executors compute the loss and
gradient over the training rows that it caches, the driver steps L-BFGS.  Settings
reproduce the objective 0.5*|w|^2 + sum of log-losses (intercept unpenalised):
MLlib minimises mean loss + regParam/2*|w|^2, so regParam = 1/n_train, with
standardisation off and a tight tolerance.
"""

from __future__ import annotations

import datetime
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from courtline.functions.dates import parse_iso_date
from courtline.operators.windows import sequence_stats
from courtline.schemas import FEATURE_COLUMNS

TRAIN, TEST = "train", "test"
QUANTILE = 0.8


# --- split -------------------------------------------------------------------

def cutoff_date(features: DataFrame, q: float = QUANTILE):
    """The exact q-quantile of game_date over rows (linear interpolation), floored to a date.

    ``percentile`` keeps one counter per distinct value, i.e. per date, so its
    state stays small however many rows there are.
    """
    day = F.percentile(F.unix_date("game_date"), F.lit(q))
    return features.agg(F.date_from_unix_date(F.floor(day).cast("int")).alias("cutoff")).scalar()


def approx_cutoff_date(features: DataFrame, q: float = QUANTILE, accuracy: int = 10000):
    """An approximate q-quantile date (rank error about 1/accuracy of the rows)."""
    day = F.percentile_approx(F.unix_date("game_date"), F.lit(q), F.lit(accuracy))
    return features.agg(F.date_from_unix_date(day).alias("cutoff")).scalar()


def with_split(features: DataFrame, cutoff) -> DataFrame:
    return features.withColumn("split", F.when(F.col("game_date") <= cutoff, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def split_summary(features: DataFrame, cutoff) -> DataFrame:
    """One row: the cutoff date and the exact train and test sizes."""
    on_or_before = F.col("game_date") <= cutoff
    return features.agg(
        F.count_if(on_or_before).alias("train_rows"),
        F.count_if(~on_or_before).alias("test_rows"),
    ).select(cutoff.alias("cutoff_date"), "train_rows", "test_rows")


def chronological_split(features: DataFrame, q: float = QUANTILE) -> DataFrame:
    return split_summary(features, cutoff_date(features, q))


def approx_split_cutoff(features: DataFrame, q: float = QUANTILE) -> DataFrame:
    return split_summary(features, approx_cutoff_date(features, q))


def assemble_features(features: DataFrame, q: float = QUANTILE) -> DataFrame:
    """Each row's six unscaled features as an array, its label and its split side."""
    split = with_split(features, cutoff_date(features, q))
    return split.select(
        "player_id", "game_id",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col("target_over").cast("double").alias("label"),
        "split",
    )


# --- fit ---------------------------------------------------------------------

def over_pipeline(n_train: int, max_iter: int = 1000, tol: float = 1e-12, columns=FEATURE_COLUMNS) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features_vec")
    lr = LogisticRegression(
        featuresCol="features_vec", labelCol="label", maxIter=max_iter, tol=tol,
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler, lr])


def feature_names(model: PipelineModel) -> list[str]:
    """The columns that a fitted model reads."""
    return model.stages[0].getInputCols()


def _labelled(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    keep = ["split"] if "split" in features.columns else []
    return features.select(
        "player_id", "game_id",
        *[F.col(c).cast("double").alias(c) for c in columns],
        F.col("target_over").cast("double").alias("label"),
        *keep,
    )


def fit_over_model(train: DataFrame, columns=FEATURE_COLUMNS) -> PipelineModel:
    """Fit on the training rows, which MLlib itself keeps in memory for the optimiser's passes."""
    return over_pipeline(train.count(), columns=columns).fit(_labelled(train, columns))


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Feature coefficients and the intercept, unrounded."""
    lr = model.stages[-1]
    rows = [(name, float(w)) for name, w in zip(feature_names(model), lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature STRING, coefficient DOUBLE")


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save (overwriting) and load the model back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


# --- scoring and metrics -------------------------------------------------------

def over_probability(model: PipelineModel):
    """The model's probability of going over as a column expression.

    The coefficients and the intercept are read once on the driver, so
    scoring is plain arithmetic inside whole-stage codegen: no model object
    (or the session its training summary holds) is shipped to executors.
    Equals MLlib's ``probability[1]``.
    """
    lr = model.stages[-1]
    margin = F.lit(float(lr.intercept))
    for name, w in zip(feature_names(model), lr.coefficients.toArray()):
        margin = margin + F.col(name).cast("double") * F.lit(float(w))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of going over and the predicted class (1 above 0.5)."""
    keep = ["split"] if "split" in features.columns else []
    prob = over_probability(model)
    return _labelled(features, feature_names(model)).select(
        "player_id", "game_id",
        F.col("label").cast("int").alias("label"),
        prob.alias("probability"),
        *keep,
    ).withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)).select(
        "player_id", "game_id", "label", "probability", "prediction", *keep)


def accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def always_under_baseline(test: DataFrame) -> DataFrame:
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("target_over") == 0).cast("double")).alias("baseline_accuracy"),
    )


def roc_auc_value(scored: DataFrame) -> float | None:
    """Exact ROC AUC (no binning; ties count one half); None if a label is absent.

    MLlib's evaluator sorts the scores across the cluster and accumulates the
    curve per partition, so no single task sees all rows.
    """
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col("probability"), F.col("label").cast("double"))))


def roc_auc(spark: SparkSession, scored: DataFrame) -> DataFrame:
    return spark.createDataFrame([(roc_auc_value(scored),)], "roc_auc DOUBLE")


def _cells(scored: DataFrame) -> DataFrame:
    lab, pred = F.col("label"), F.col("prediction")
    return scored.agg(*[
        F.count_if((lab == a) & (pred == p)).alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)
    ])


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts for all four (actual, predicted) cells, empty cells as 0."""
    cells = _cells(scored)
    grid = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
        for a in (0, 1) for p in (0, 1)
    ])
    return cells.select(F.inline(grid))


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means; 0/0 is 0."""
    c = _cells(scored)
    per_class = {}
    for k, other in ((0, 1), (1, 0)):
        tp = F.col(f"c{k}{k}")
        predicted = F.col(f"c{k}{k}") + F.col(f"c{other}{k}")
        support = F.col(f"c{k}{k}") + F.col(f"c{k}{other}")
        p = _safe_div(tp, predicted)
        r = _safe_div(tp, support)
        f1 = _safe_div(2 * p * r, p + r)
        per_class[k] = (p, r, f1, support)
    total = per_class[0][3] + per_class[1][3]

    def row(name, p, r, f1, support):
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    macro = [(per_class[0][i] + per_class[1][i]) / 2 for i in range(3)]
    weighted = [_safe_div(per_class[0][i] * per_class[0][3] + per_class[1][i] * per_class[1][3], total)
                for i in range(3)]
    grid = F.array(
        row("0", *per_class[0]),
        row("1", *per_class[1]),
        row("macro avg", *macro, total),
        row("weighted avg", *weighted, total),
    )
    return c.select(F.inline(grid))


def metrics_table(spark: SparkSession, split: DataFrame, scored_test: DataFrame, test: DataFrame,
                  coefs: DataFrame) -> DataFrame:
    """The training job's metrics as (section, name, value) rows."""
    s = split.first()
    auc = roc_auc_value(scored_test)
    acc = accuracy(scored_test).first()
    base = always_under_baseline(test).first()
    rows = [
        ("split", "train_rows", float(s["train_rows"])),
        ("split", "test_rows", float(s["test_rows"])),
        ("split", "cutoff_day", float((s["cutoff_date"] - datetime.date(1970, 1, 1)).days)),
        ("metric", "accuracy", acc["accuracy"]),
        ("metric", "roc_auc", auc),
        ("metric", "baseline_accuracy", base["baseline_accuracy"]),
    ]
    for r in classification_report(scored_test).collect():
        for measure in ("precision", "recall", "f1", "support"):
            rows.append(("report", f"{r['class_name']}.{measure}", float(r[measure])))
    for r in coefs.collect():
        rows.append(("coefficient", r["feature"], float(r["coefficient"])))
    return spark.createDataFrame(rows, "section STRING, name STRING, value DOUBLE")


# --- comparisons ---------------------------------------------------------------

BACKTEST_SCHEMA = ("month DATE, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, baseline_accuracy DOUBLE, "
                   "roc_auc DOUBLE")
COMPARISON_SCHEMA = ("model STRING, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, roc_auc DOUBLE, "
                     "log_loss DOUBLE, baseline_accuracy DOUBLE")


def _quality(scored: DataFrame) -> dict:
    """Row count, accuracy, mean log-loss, share of label 0 and exact AUC of scored rows."""
    given = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    row = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(given)).alias("log_loss"),
        F.avg((F.col("label") == 0).cast("double")).alias("baseline_accuracy")).first()
    return row.asDict() | {"roc_auc": roc_auc_value(scored)}


def compare_models(spark: SparkSession, features: DataFrame, columns: dict[str, tuple]) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fits a model on each named set of columns, over one chronological split; returns their metrics and the models."""
    split = with_split(features, cutoff_date(features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)
        train_rows = train.count()
        models = {name: fit_over_model(train, chosen) for name, chosen in columns.items()}
        found = [{"model": name, "train_rows": train_rows} | _quality(score(fitted, test)) for name, fitted in models.items()]
    finally:
        split.unpersist()
    names = [c.split()[0] for c in COMPARISON_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in found], COMPARISON_SCHEMA), models


def _loss_terms(batches, models: np.ndarray, months: np.ndarray):
    """What these rows add to the loss of each model and to its derivatives; a model counts rows before its month only."""
    width = models.shape[1]
    upper = np.triu_indices(width)
    sums = np.zeros((len(models), 1 + width + len(upper[0])))
    for rows in batches:
        values = rows.to_numpy(float)
        first = np.searchsorted(months, values[:, 0], side="right")
        for k in np.unique(first[first < len(models)]):
            y, x = values[first == k, 1:2], values[first == k, 2:]
            x = np.hstack([x, np.ones((len(x), 1))])
            margin = x @ models[k:].T
            p = 0.5 * (1 + np.tanh(margin / 2))
            sums[k:, 0] += (np.logaddexp(0, margin) - y * margin).sum(axis=0)
            sums[k:, 1:width + 1] += (p - y).T @ x
            sums[k:, width + 1:] += (p * (1 - p)).T @ (x[:, upper[0]] * x[:, upper[1]])
    out = pd.DataFrame(sums, columns=[f"s{i}" for i in range(sums.shape[1])])
    out.insert(0, "model", np.arange(len(models)))
    yield out


def fit_by_month(rows: DataFrame, months: list[datetime.date], columns=FEATURE_COLUMNS, most_steps: int = 100) -> np.ndarray:
    """For each month (in order) the coefficients and, last, the intercept fitted on the rows dated before it.

    ``rows`` holds ``month``, ``target_over`` and the columns.  Each pass over the rows takes one Newton step of all models,
    for the same objective as :func:`fit_over_model`; a step that would raise a model's loss is halved.
    """
    width = len(columns) + 1
    upper = np.triu_indices(width)
    days = np.array([(m - datetime.date(1970, 1, 1)).days for m in months])
    data = rows.select(F.unix_date("month").alias("day"), *[F.col(c).cast("double") for c in ("target_over", *columns)])
    names = [f"s{i}" for i in range(1 + width + len(upper[0]))]
    schema = "model long, " + ", ".join(f"{n} double" for n in names)
    penalty = np.append(np.ones(width - 1), 0.0)
    best, step = np.zeros((len(months), width)), np.zeros((len(months), width))
    loss, todo = np.full(len(months), np.inf), np.arange(len(months))
    for _ in range(most_steps):
        if not len(todo):
            return best
        tried = best[todo] + step[todo]
        sums = data.mapInPandas(partial(_loss_terms, models=tried, months=days[todo]), schema)
        found = {r["model"]: np.array(r[1:]) for r in sums.groupBy("model").agg(*[F.sum(n).alias(n) for n in names]).collect()}
        left = []
        for i, k in enumerate(todo):
            w, terms = tried[i], found[i]
            now = terms[0] + 0.5 * (penalty * w * w).sum()
            if now > loss[k] + 1e-10 * abs(loss[k]):
                step[k] /= 2
                left.append(k)
                continue
            slope = terms[1:width + 1] + penalty * w
            curve = np.zeros((width, width))
            curve[upper] = terms[width + 1:]
            curve = curve + np.triu(curve, 1).T + np.diag(penalty)
            step[k] = -np.linalg.solve(curve, slope)
            best[k], loss[k] = w, now
            if -slope @ step[k] < 1e-12:
                best[k] = w + step[k]
            else:
                left.append(k)
        todo = np.array(left, dtype=int)
    return best


def monthly_quality(scored: DataFrame) -> DataFrame:
    """Per month of ``month, label, probability`` rows: size, accuracy, share of label 0, and exact AUC (NULL if a label is absent).

    Rows are ranked within narrow ranges of the probability, and the ranges within the month, so no task ranks a whole month.
    """
    alike = scored.groupBy("month", F.floor(F.col("probability") * 1000).alias("range"), "probability").agg(
        F.count_if(F.col("label") == 1).alias("over"), F.count_if(F.col("label") == 0).alias("under"))
    within = Window.partitionBy("month", "range").orderBy("probability")
    wins = F.col("over") * (F.sum("under").over(within) - F.col("under") / 2)
    right = F.when(F.col("probability") > 0.5, F.col("over")).otherwise(F.col("under"))
    ranges = alike.select("month", "range", "over", "under", wins.alias("wins"), right.alias("right")).groupBy("month", "range").agg(
        *[F.sum(c).alias(c) for c in ("over", "under", "wins", "right")])
    lower = F.sum("under").over(Window.partitionBy("month").orderBy("range")) - F.col("under")
    months = ranges.withColumn("wins", F.col("wins") + F.col("over").cast("double") * lower).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("over", "under", "wins", "right")])
    size = F.col("over") + F.col("under")
    return months.select(
        "month", size.alias("test_rows"), (F.col("right") / size).alias("accuracy"), (F.col("under") / size).alias("baseline_accuracy"),
        F.try_divide("wins", F.col("over").cast("double") * F.col("under")).alias("roc_auc"))


def walk_forward_backtest(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Each month's rows scored by a model that is fitted on all rows dated before the month.

    Months whose earlier rows lack a label are left out.  All months are fitted together and scored together.
    """
    rows = features.select("target_over", *FEATURE_COLUMNS, F.trunc("game_date", "month").alias("month"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = rows.groupBy("month").agg(F.count_if(F.col("target_over") == 1).alias("over"),
                                           F.count_if(F.col("target_over") == 0).alias("under")).orderBy("month").collect()
        train, over, under = {}, 0, 0
        for m in months:
            if over and under:
                train[m.month] = over + under
            over, under = over + m.over, under + m.under
        models = fit_by_month(rows, list(train))
        fitted = spark.createDataFrame(
            [(m, n, [float(c) for c in w]) for (m, n), w in zip(train.items(), models)], "month DATE, train_rows BIGINT, w ARRAY<DOUBLE>")
        margin = F.col("w")[len(FEATURE_COLUMNS)]
        for i, name in enumerate(FEATURE_COLUMNS):
            margin = margin + F.col(name).cast("double") * F.col("w")[i]
        scored = rows.join(F.broadcast(fitted), "month").select(
            "month", F.col("target_over").alias("label"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"))
        found = monthly_quality(scored).collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(q["month"], train[q["month"]], *q[1:]) for q in found], BACKTEST_SCHEMA)


# --- the next game ---------------------------------------------------------------

def next_team_games(schedule: DataFrame, found: DataFrame) -> DataFrame:
    """Each team's next game: ``team_id, game_id, game_date, is_home, opponent_team_id``.

    ``schedule`` lists games, postponed ones again; the latest listing of a game counts.  Games among ``found (game_id)``
    have been played.
    """
    listed = schedule.groupBy(F.col("GAME_ID").alias("game_id")).agg(
        F.max_by(F.struct(parse_iso_date(F.col("GAME_DATE")).alias("game_date"), "HOME_TEAM_ID", "AWAY_TEAM_ID"), "feed_seq").alias("g"))
    to_come = listed.join(found, "game_id", "left_anti").where("g.game_date is not null")

    def side(team: str, other: str, is_home: int):
        return F.struct(F.col(f"g.{team}").alias("team_id"), F.struct(
            "g.game_date", "game_id", F.lit(is_home).alias("is_home"), F.col(f"g.{other}").alias("opponent_team_id")).alias("next"))

    sides = to_come.select(F.inline(F.array(side("HOME_TEAM_ID", "AWAY_TEAM_ID", 1), side("AWAY_TEAM_ID", "HOME_TEAM_ID", 0))))
    return sides.groupBy("team_id").agg(F.min("next").alias("next")).select("team_id", "next.*")


def next_game_features(lines: DataFrame, next_games: DataFrame, window: int = 10, min_history: int = 3,
                       most_days: int = 120) -> DataFrame:
    """The model's features of each player's next game, from all lines so far.

    ``lines`` holds each player line with the team played for; a player's next game is the next one of the
    team that the player last played for.  Players who have not played for ``most_days`` before it are left out.
    """
    seq = sequence_stats(lines, "player_id", ["game_date", "game_id"], "points", "game_date", trail=window)
    last = seq.where("_is_last").select(
        "player_id", "team_id", F.col("game_date").alias("last_game_date"),
        F.when(F.col("_trail_n") >= min_history, F.col("_trail_sum") / F.col("_trail_n")).alias("rolling_10_avg"),
        F.when(F.col("_total_n") >= min_history, F.col("_total_sum") / F.col("_total_n")).alias("season_avg_so_far"))
    rest = F.datediff("game_date", "last_game_date")
    return last.dropna(subset=["rolling_10_avg", "season_avg_so_far"]).join(next_games, "team_id").where(rest.between(1, most_days)).select(
        "player_id", "team_id", "game_id", "game_date", "opponent_team_id", "last_game_date", "rolling_10_avg", "season_avg_so_far",
        "is_home", rest.alias("days_rest"), (rest == 1).cast("int").alias("is_back_to_back"),
        (F.col("rolling_10_avg") - F.col("season_avg_so_far")).alias("hot_cold_diff"))


def predict_next_game(model: PipelineModel, features: DataFrame, players: DataFrame) -> DataFrame:
    """The probability that each player goes over the prior 10-game mean in the next scheduled game."""
    scored = features.withColumn("probability_over", over_probability(model))
    return scored.join(players.select("player_id", "player_name"), "player_id").select(
        "player_id", "player_name", *[c for c in features.columns if c != "player_id"], "probability_over",
        (F.col("probability_over") > 0.5).cast("int").alias("prediction"))
