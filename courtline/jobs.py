"""Runnable jobs: each takes ``(spark, feed_dir)`` and returns a DataFrame.

``feed_dir`` is a folder of landed feeds (``team_list.parquet``,
``rosters.parquet``, ...).  The jobs share one store per feed folder, built by
the season load on first use (see :func:`courtline.plans.season.ensure_loaded`);
derived tables (features, the fitted model) are written there once and reused.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.plans import analytics, features, incremental, ingest, lineups, matchups, model, profiles, ratings, saved_sql, season
from courtline.plans.approx import approx_active_players as _approx_active_players
from courtline.plans.approx import approx_games_found as _approx_games_found
from courtline.schemas import CORE_TABLES, FEATURE_COLUMNS, FEATURES_SCHEMA, LOAD_FEEDS, TABLE_SCHEMAS
from courtline.sources.feeds import feed_path, read_feed, read_feeds
from courtline.sources.store import Store, block_digits, store_for_feeds
from courtline.streaming import box_streams

FEATURES_TABLE = "features"
MODEL_DIR = "models/over_model"
OPPONENT_FEATURES = "opponent_features"
OPPONENT_FEATURES_SCHEMA = T.StructType(FEATURES_SCHEMA.fields + [
    T.StructField("opponent_team_id", T.LongType()), T.StructField("opponent_points_allowed", T.DoubleType())])


class Season:
    """The loaded store of one feed folder and the tables derived from it."""

    def __init__(self, spark: SparkSession, feed_dir: str, store: Store | None = None):
        self.spark = spark
        self.feed_dir = feed_dir
        self.store: Store = store or season.ensure_loaded(spark, feed_dir)

    def feed(self, kind: str) -> DataFrame:
        return read_feed(self.spark, kind, feed_path(self.feed_dir, kind))

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def joined(self) -> DataFrame:
        return analytics.star_join(self.table("player_game_stats"), self.table("players"), self.table("games"))

    def player_games(self) -> DataFrame:
        return features.build_player_games(self.joined())

    def features(self) -> DataFrame:
        """The stored feature table, written on first use."""
        if self.store.marker(FEATURES_TABLE) is None:
            self.store.overwrite(FEATURES_TABLE, features.engineer_features(
                self.player_games(), stats=self.table("player_game_stats")))
            self.store.set_marker(FEATURES_TABLE, {})
        return self.store.read(FEATURES_TABLE, schema=FEATURES_SCHEMA)

    def team_lines(self) -> DataFrame:
        """The stored player lines with the team that each was played for."""
        return matchups.team_lines(
            self.feed("player_box"), self.table("games"), ingest.loaded_game_ids(season.decisions(self.store)))

    def opponent_features(self) -> DataFrame:
        """The stored feature table with the opponent's record, written on first use."""
        if self.store.marker(OPPONENT_FEATURES) is None:
            self.store.overwrite(OPPONENT_FEATURES, matchups.opponent_features(
                self.features(), self.table("games"), self.team_lines()))
            self.store.set_marker(OPPONENT_FEATURES, {})
        return self.store.read(OPPONENT_FEATURES, schema=OPPONENT_FEATURES_SCHEMA)

    def cutoff(self):
        return model.cutoff_date(self.features())

    def split_features(self) -> DataFrame:
        return model.with_split(self.features(), self.cutoff())

    def train(self) -> DataFrame:
        return self.split_features().where(F.col("split") == model.TRAIN)

    def test(self) -> DataFrame:
        return self.split_features().where(F.col("split") == model.TEST)

    def model(self) -> PipelineModel:
        """The fitted over/under model, fitted and saved on first use."""
        path = self.store.path(MODEL_DIR)
        if self.store.marker("over_model") is None:
            fitted = model.fit_over_model(self.train())
            model.save_model(fitted, path)
            self.store.set_marker("over_model", {})
            return fitted
        return PipelineModel.load(path)

    def scored_test(self) -> DataFrame:
        return model.score(self.model(), self.test())


# --- ingest ------------------------------------------------------------------

def _checked_rosters(s: Season) -> DataFrame:
    return ingest.roster_checks(s.feed("rosters"), s.table("teams"))


def load_teams(spark, feed_dir):
    return Season(spark, feed_dir).table("teams")


def load_rosters(spark, feed_dir):
    return ingest.load_rosters(_checked_rosters(Season(spark, feed_dir)))


def rejected_roster_rows(spark, feed_dir):
    return Season(spark, feed_dir).table("rejected_roster_rows")


def quarantine_games(spark, feed_dir):
    return season.game_outcomes(Season(spark, feed_dir).store)


def load_games_and_stats(spark, feed_dir):
    return season.game_outcomes(Season(spark, feed_dir).store)


def pair_games(spark, feed_dir):
    return Season(spark, feed_dir).table("games")


def load_player_stats(spark, feed_dir):
    return Season(spark, feed_dir).table("player_game_stats")


def load_team_stats(spark, feed_dir):
    return Season(spark, feed_dir).table("team_game_stats")


def backfill_players(spark, feed_dir):
    s = Season(spark, feed_dir)
    loaded = ingest.loaded_game_ids(season.decisions(s.store))
    return ingest.backfill_players(s.feed("player_box"), loaded, ingest.load_rosters(_checked_rosters(s)))


def parse_minutes(spark, feed_dir):
    return ingest.parse_minutes_rows(read_feed(spark, "player_box", feed_path(feed_dir, "player_box")))


def check_constraints(spark, feed_dir):
    return season.constraint_report(Season(spark, feed_dir).store)


def load_audit(spark, feed_dir):
    return season.build_audit(Season(spark, feed_dir).store)


def season_load(spark, feed_dir):
    return season.build_audit(Season(spark, feed_dir).store)


def _league_store(spark, feed_dir, season_name: str, league_id: str) -> Store:
    """A store of its own for one season of one league."""
    tag = hashlib.sha1(f"{season_name}/{league_id}".encode()).hexdigest()[:12]
    store = Store(spark, f"{season.feed_store(spark, feed_dir).root}-part-{tag}")
    if store.marker(season.LOADED_MARKER) is None:
        feeds = season.league_season(read_feeds(spark, feed_dir, LOAD_FEEDS), season_name, league_id)
        season.season_load(spark, feeds, store)
        store.set_marker(season.LOADED_MARKER, {"season": season_name, "league_id": league_id})
    return store


def load_league_season(spark, feed_dir, season: str = "2023-24", league_id: str = "00"):
    """The joined player lines of one season of one league, loaded from its own feed rows alone."""
    return Season(spark, feed_dir, _league_store(spark, feed_dir, season, league_id)).joined()


def resume_season_load(spark, feed_dir):
    """Finish whatever load the store holds (a complete one is left unchanged) and report sizes."""
    store = season.feed_store(spark, feed_dir)
    season.finish_load(spark, feed_dir, store)
    rows = [(name, store.row_count(name)) for name in CORE_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT")


# --- analytics ---------------------------------------------------------------

def star_join(spark, feed_dir):
    return Season(spark, feed_dir).joined()


def hot_cold_players(spark, feed_dir):
    s = Season(spark, feed_dir)
    return analytics.hot_cold_players(s.joined(), stats=s.table("player_game_stats"), games=s.table("games"))


def home_away_splits(spark, feed_dir):
    return analytics.home_away_splits(Season(spark, feed_dir).joined())


def home_away_all_players(spark, feed_dir):
    return analytics.home_away_all_players(Season(spark, feed_dir).joined())


def rest_days_effect(spark, feed_dir):
    s = Season(spark, feed_dir)
    return analytics.rest_days_effect(s.joined(), stats=s.table("player_game_stats"))


def rest_split_all_players(spark, feed_dir):
    s = Season(spark, feed_dir)
    return analytics.rest_split_all_players(s.joined(), stats=s.table("player_game_stats"))


def traded_players(spark, feed_dir):
    s = Season(spark, feed_dir)
    kept = ingest.kept_player_box_rows(s.feed("player_box"), ingest.loaded_game_ids(season.decisions(s.store)))
    return analytics.traded_players(kept, s.table("players"))


def season_averages_rollup(spark, feed_dir):
    """Fill player_season_averages from the loaded tables.

    It is written to a sibling store, so the season-load store keeps exactly
    what a season load leaves (an empty averages table).
    """
    s = Season(spark, feed_dir)
    target = Store(spark, f"{s.store.root}-rollup")
    target.overwrite("player_season_averages", analytics.season_averages_rollup(s.joined()))
    return target.read("player_season_averages")


def reconcile_game_scores(spark, feed_dir):
    """Final scores that differ from the team box score or the sum of player lines, and those that agree."""
    s = Season(spark, feed_dir)
    return matchups.reconcile_game_scores(s.table("games"), s.table("team_game_stats"), s.team_lines())


def player_team_stints(spark, feed_dir):
    return matchups.player_team_stints(Season(spark, feed_dir).team_lines())


def roster_team_at_game(spark, feed_dir):
    """Each stored player line with the team that rosters listed for the player just before the game."""
    s = Season(spark, feed_dir)
    return lineups.roster_team_at_game(s.team_lines(), _checked_rosters(s).where("reason IS NULL"))


def games_missed(spark, feed_dir):
    """Every absence of a player and the team's games in it."""
    s = Season(spark, feed_dir)
    return lineups.games_missed(s.team_lines(), s.table("games"))


def scoring_cube(spark, feed_dir):
    """Scoring by season, league, venue and player with every subtotal."""
    s = Season(spark, feed_dir)
    return lineups.scoring_cube(s.team_lines(), s.feed("team_list"))


def teammate_absence_effect(spark, feed_dir):
    """How each player's scoring changes when a given team-mate does not play."""
    return lineups.teammate_absence_effect(Season(spark, feed_dir).team_lines())


def team_power_ranking(spark, feed_dir):
    """Teams of each league and season by strength, judged by margins and opponents."""
    s = Season(spark, feed_dir)
    return ratings.team_power_ranking(s.table("games"), s.feed("team_list"))


def apply_stat_corrections(spark, feed_dir):
    """The values that the latest deliveries of box scores change in the stored player lines.

    The corrected table is written to a sibling store, so the season load's own stays as loaded.
    """
    s = Season(spark, feed_dir)
    stats, target = s.table("player_game_stats"), Store(spark, f"{s.store.root}-corrected")
    target.overwrite("player_game_stats", lineups.corrected_stats(
        stats, s.feed("player_box"), ingest.loaded_game_ids(season.decisions(s.store))))
    return lineups.changed_stats(stats, target.read("player_game_stats"))


def player_list(spark, feed_dir):
    return profiles.player_list(Season(spark, feed_dir).table("players"))


def player_timeline(spark, feed_dir, name: str | None = None):
    """The form chart of the players with this name, or of all players."""
    s = Season(spark, feed_dir)
    return profiles.player_timeline(s.joined(), name, stats=s.table("player_game_stats"))


def player_form_summary(spark, feed_dir):
    s = Season(spark, feed_dir)
    return profiles.player_form_summary(s.joined(), s.table("players"))


def player_game_log(spark, feed_dir, name: str | None = None):
    """The box-score lines of the players with this name, or of all players."""
    return profiles.player_game_log(Season(spark, feed_dir).joined(), name)


def find_player_games(spark, feed_dir, pattern: str | None = None, season: str = "2023-24", n: int = 5):
    """The latest games of the first player whose name matches, in one season."""
    directory = read_feed(spark, "player_directory", feed_path(feed_dir, "player_directory"))
    log = read_feed(spark, "player_log", feed_path(feed_dir, "player_log"))
    return profiles.find_player_games(directory, log, pattern, season, n)


def approx_games_found(spark, feed_dir):
    return _approx_games_found(read_feed(spark, "game_list", feed_path(feed_dir, "game_list")))


def approx_active_players(spark, feed_dir):
    s = Season(spark, feed_dir)
    return _approx_active_players(s.table("player_game_stats"), season.decisions(s.store))


# --- features ----------------------------------------------------------------

def build_player_games(spark, feed_dir):
    s = Season(spark, feed_dir)
    return features.export_player_games(spark, s.player_games(), s.store.path("exports/player_games_csv"))


def engineer_features(spark, feed_dir):
    return Season(spark, feed_dir).features()


def opponent_features(spark, feed_dir):
    return Season(spark, feed_dir).opponent_features()


def feature_audit(spark, feed_dir):
    s = Season(spark, feed_dir)
    return features.feature_audit(s.player_games(), s.features())


def features_csv_roundtrip(spark, feed_dir):
    s = Season(spark, feed_dir)
    return features.features_csv_roundtrip(spark, s.features(), s.store.path("exports/features_csv"))


def chronological_split(spark, feed_dir):
    return model.chronological_split(Season(spark, feed_dir).features())


def approx_split_cutoff(spark, feed_dir):
    return model.approx_split_cutoff(Season(spark, feed_dir).features())


def assemble_features(spark, feed_dir):
    return model.assemble_features(Season(spark, feed_dir).features())


# --- model -------------------------------------------------------------------

def fit_over_model(spark, feed_dir):
    return model.coefficients(spark, Season(spark, feed_dir).model())


def save_model(spark, feed_dir):
    s = Season(spark, feed_dir)
    reloaded = model.save_model(s.model(), s.store.path("models/over_model_copy"))
    return model.coefficients(spark, reloaded)


def score_test_games(spark, feed_dir):
    return Season(spark, feed_dir).scored_test()


def score_all_feature_rows(spark, feed_dir):
    s = Season(spark, feed_dir)
    return model.score(s.model(), s.split_features())


def model_accuracy(spark, feed_dir):
    return model.accuracy(Season(spark, feed_dir).scored_test())


def model_roc_auc(spark, feed_dir):
    return model.roc_auc(spark, Season(spark, feed_dir).scored_test())


def model_confusion_matrix(spark, feed_dir):
    return model.confusion_matrix(Season(spark, feed_dir).scored_test())


def model_classification_report(spark, feed_dir):
    return model.classification_report(Season(spark, feed_dir).scored_test())


def always_under_baseline(spark, feed_dir):
    return model.always_under_baseline(Season(spark, feed_dir).test())


def train_over_model(spark, feed_dir):
    return _train(Season(spark, feed_dir))


def _train(s: Season) -> DataFrame:
    """Split, fit, evaluate, write the metrics table and save the model."""
    spark = s.spark
    feats = s.features()
    cutoff = model.cutoff_date(feats)
    split = model.with_split(feats, cutoff)
    train = split.where(F.col("split") == model.TRAIN)
    test = split.where(F.col("split") == model.TEST)
    fitted = model.fit_over_model(train)
    model.save_model(fitted, s.store.path(MODEL_DIR))
    s.store.set_marker("over_model", {})
    metrics = model.metrics_table(spark, model.split_summary(feats, cutoff), model.score(fitted, test), test,
                                  model.coefficients(spark, fitted))
    s.store.overwrite("metrics", metrics)
    return s.store.read("metrics", schema=METRICS_SCHEMA)


def train_opponent_model(spark, feed_dir):
    """Compares the over/under model with one that also knows the opponent's defence.

    Writes the comparison, both models and their coefficients to the store.
    """
    s = Season(spark, feed_dir)
    known = s.opponent_features().where(F.col("opponent_points_allowed").isNotNull())
    found, models = model.compare_models(
        spark, known, {"base": FEATURE_COLUMNS, "opponent": (*FEATURE_COLUMNS, "opponent_points_allowed")})
    for name, fitted in models.items():
        model.save_model(fitted, s.store.path(f"models/comparison_{name}"))
        s.store.overwrite(f"comparison_coefficients_{name}", model.coefficients(spark, fitted))
    s.store.overwrite("model_comparison", found)
    return s.store.read("model_comparison", schema=model.COMPARISON_SCHEMA)


def walk_forward_backtest(spark, feed_dir):
    """Monthly metrics of models that are trained on earlier games only, written to the store."""
    s = Season(spark, feed_dir)
    s.store.overwrite("backtest", model.walk_forward_backtest(spark, s.features()))
    return s.store.read("backtest", schema=model.BACKTEST_SCHEMA)


def predict_next_game(spark, feed_dir):
    s = Season(spark, feed_dir)
    to_come = model.next_team_games(s.feed("schedule"), season.decisions(s.store).select("game_id"))
    return model.predict_next_game(s.model(), model.next_game_features(s.team_lines(), to_come), s.table("players"))


METRICS_SCHEMA = "section STRING, name STRING, value DOUBLE"


# --- incremental loading -------------------------------------------------------

def _replayed_store(spark, feed_dir) -> Store:
    """The feeds merged day by day in date order."""
    store = Store(spark, f"{season.feed_store(spark, feed_dir).root}-daily")
    if store.marker("replayed") is None:
        feeds = read_feeds(spark, feed_dir, LOAD_FEEDS)
        incremental.replay_feeds(spark, store, feeds)
        store.set_marker("replayed", {})
    return store


def load_new_feed_files(spark, feed_dir, since: str = "2024-01-15 00:00:00+00:00"):
    """Merges what landed in the folder since the last call into one lasting store, and reports what changed.

    The first call loads the rows fetched before ``since`` and reports what the later ones change.  The store belongs to
    the folder's path, not to its contents, and remembers the rows it has received.
    """
    feeds = read_feeds(spark, feed_dir, LOAD_FEEDS)
    store = Store(spark, f"{store_for_feeds(spark, feed_dir).root}/growing-{season.STORE_LAYOUT}-{block_digits(spark)}")
    if store.marker("first_load") is None:
        earlier = F.coalesce(F.col("fetched_at") < F.lit(since).cast("timestamp"), F.lit(False))
        incremental.merge_batch(spark, store, {kind: rows.where(earlier) for kind, rows in feeds.items()})
        store.set_marker("first_load", {"since": since})
    return incremental.merge_new_rows(spark, store, feeds)


def incremental_feed_load(spark, feed_dir):
    """Merge the feeds in daily batches (in date order) and return the final game outcomes."""
    return season.game_outcomes(_replayed_store(spark, feed_dir))


def refresh_season_averages(spark, feed_dir):
    """Season averages, which every merge keeps current for the seasons that it touches."""
    return _replayed_store(spark, feed_dir).read("player_season_averages")


def daily_refresh(spark, feed_dir):
    """Daily runs: merge, refresh averages; after the latest day rebuild features and retrain."""
    store = _replayed_store(spark, feed_dir)
    s = Season(spark, feed_dir, store)
    if store.marker("metrics") is None:
        store.clear_marker(FEATURES_TABLE)
        _train(s)
        store.set_marker("metrics", {})
    return store.read("metrics", schema=METRICS_SCHEMA)


# --- streaming -----------------------------------------------------------------

def _streamed_store(spark, feed_dir) -> Store:
    """Teams and rosters loaded, then the game feeds streamed to completion (once per feed folder)."""
    store = Store(spark, f"{season.feed_store(spark, feed_dir).root}-stream")
    if store.marker("streamed") is None:
        box_streams.load_dimensions(spark, store, read_feed(spark, "team_list", feed_path(feed_dir, "team_list")),
                                    read_feed(spark, "rosters", feed_path(feed_dir, "rosters")))
        paths = {kind: feed_path(feed_dir, kind) for kind in box_streams.STREAM_FEEDS}
        box_streams.run_streams(spark, store, paths, store.path("_checkpoints"))
        store.set_marker("streamed", {})
    return store


def streaming_game_status(spark, feed_dir):
    return season.game_outcomes(_streamed_store(spark, feed_dir))


def streaming_box_ingest(spark, feed_dir):
    return _streamed_store(spark, feed_dir).read("player_game_stats")


def streaming_hot_cold_players(spark, feed_dir):
    return box_streams.board(_streamed_store(spark, feed_dir))


def streaming_player_form(spark, feed_dir):
    return box_streams.form(_streamed_store(spark, feed_dir))


def streaming_features(spark, feed_dir):
    return box_streams.feature_rows(_streamed_store(spark, feed_dir))


# --- saved SQL -----------------------------------------------------------------

def run_saved_query(spark, feed_dir, path: str | None = None, params: dict | None = None):
    """Run a saved SQL file over the stored tables (by default the bundled season scoring query)."""
    store = Season(spark, feed_dir).store
    path = path or str(saved_sql.SAVED_DIR / "season_scoring.sql")
    return saved_sql.run_saved_query(spark, store, path, params if params is not None else {"first_season": ""})
