"""Runnable jobs: one function per job, each taking (spark, data_dir).

``data_dir`` holds the four feed tables (match_lines, player_lines,
fixture_lines, season_files) as Parquet. Jobs that write output put it in a
fresh folder below the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import profiles
from touchline.operators.clean import standardize_names as standardize_names_op
from touchline.operators.ranking import global_position
from touchline.operators.scaling import (
    MODEL_FEATURES,
    ROLLING_FEATURES,
    ROLLING_WINDOWS,
    feature_positions,
    scaling_stats as feature_scaling_stats,
)
from touchline.operators.standings import league_tables as tables_of
from touchline.operators.summaries import (
    H2H_COLUMNS,
    head_to_head_before,
    head_to_head_stats as h2h_stats,
    join_head_to_head as attach_h2h,
    join_season_stats as attach_season,
    outcome_flags as flags_of,
    season_home_stats as season_stats_of,
    season_stats_before,
)
from touchline.plans import audit
from touchline.plans import features as feat
from touchline.plans import insight
from touchline.plans import model as mdl
from touchline.plans import process as proc
from touchline.plans.fixtures import dated_fixtures, featurized_fixtures, fixtures_without_history as no_history, forecast
from touchline.plans.publish import publish
from touchline.session import materialize, run_dir, shared_dir
from touchline.sources import catalog
from touchline.sources.csv import read_csv_text, row_differences, write_csv
from touchline.streaming.upsert import latest_versions

KEY = ["file_id", "line_no"]


def training_params(spark: SparkSession) -> dict:
    """Boosting parameters for the jobs: GBT_PARAMS, with another round count
    where the session sets ``spark.touchline.gbt.maxIter``."""
    rounds = int(spark.conf.get("spark.touchline.gbt.maxIter", str(mdl.GBT_PARAMS["maxIter"])))
    return {**mdl.GBT_PARAMS, "maxIter": rounds}


def _feeds(spark: SparkSession, data_dir: str) -> proc.Feeds:
    return proc.Feeds(spark, data_dir)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, date, clubs and goals of every processed match, computed when read."""
    f = _feeds(spark, data_dir)
    return proc.match_results(f.match_lines, f.season_files)


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, written once to a run folder and read back, for jobs that read
    it from several branches."""
    return materialize(_matches(spark, data_dir), run_dir(spark, "matches"))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags_of(_processed(spark, data_dir))


# ---------------------------------------------------------------- sources

def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, missing required columns and line count of every catalogued file."""
    f = _feeds(spark, data_dir)
    return catalog.validate_sources(f.season_files, f.match_lines, f.player_lines, f.fixture_lines)


def typed_match_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of valid season files, each once, values parsed from text."""
    f = _feeds(spark, data_dir)
    return catalog.typed_match_scan(f.match_lines, f.season_files)


def typed_player_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of valid squad files, each once, counts parsed."""
    f = _feeds(spark, data_dir)
    return catalog.typed_player_scan(f.player_lines, f.season_files)


def typed_fixture_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of valid fixture files, each once, dates parsed."""
    f = _feeds(spark, data_dir)
    return catalog.typed_fixture_scan(f.fixture_lines, f.season_files)


# ---------------------------------------------------------------- cleaning

def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team columns of every typed match line with the club-name aliases applied."""
    f = _feeds(spark, data_dir)
    return standardize_names_op(catalog.typed_match_scan(f.match_lines, f.season_files, only=("HomeTeam", "AwayTeam")))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed line's date text, parsed date and whether the text is bad."""
    from touchline.functions.text import is_bad_date_text
    f = _feeds(spark, data_dir)
    t = catalog.typed_match_scan(f.match_lines, f.season_files, keep_raw=True, only=("Date",))
    return t.select(*KEY, F.col("raw_date").alias("date_text"), "Date",
                    is_bad_date_text("raw_date").alias("bad"))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid season files stacked by column name, names standardised."""
    f = _feeds(spark, data_dir)
    return proc.union_seasons(f.match_lines, f.season_files)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lines with unreadable date or goal text."""
    f = _feeds(spark, data_dir)
    out = run_dir(spark, "quarantine")
    proc.quarantine(f.match_lines, f.season_files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def team_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad goal and assist totals per standardised club."""
    from touchline.operators.clean import team_player_totals as totals
    f = _feeds(spark, data_dir)
    return totals(catalog.typed_player_scan(f.player_lines, f.season_files))


def join_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' squad totals on every line of union_seasons."""
    from touchline.operators.clean import join_player_totals as attach, team_player_totals as totals
    f = _feeds(spark, data_dir)
    lines = proc.union_seasons(f.match_lines, f.season_files)
    t = totals(catalog.typed_player_scan(f.player_lines, f.season_files))
    return attach(lines, t).select(*KEY, "HomeTeam", "AwayTeam", "HomeTeamGoals", "HomeTeamAssists",
                                   "AwayTeamGoals", "AwayTeamAssists")


def process_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, type, quarantine, standardise, add squad totals; write and
    return the processed match table."""
    return proc.process_matches(_feeds(spark, data_dir), run_dir(spark, "process_matches"))


def reconcile_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match file: delivered lines that are copies, skipped, quarantined or processed."""
    f = _feeds(spark, data_dir)
    return audit.reconcile_match_files(f.match_lines, f.season_files)


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that a re-delivered season file amended, added or removed."""
    f = _feeds(spark, data_dir)
    return audit.result_corrections(f.match_lines, f.season_files)


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table of every division and season, from the newest version of its results."""
    f = _feeds(spark, data_dir)
    return tables_of(latest_versions(f.season_files, f.match_lines))


def publish_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the processed and feature tables with their reports in ``out_dir``
    (default: ``published`` in the shared folder) and list them.

    Each table is a Parquet folder of its name. A run replaces the earlier one as a
    whole; one that fails leaves it as it is.
    """
    features, work = _engineered(spark, data_dir, "publish_outputs")
    tables = {
        "processed_historical_data": spark.read.parquet(f"{work}/processed"),
        "engineered_features": features,
        "scaling_stats": spark.read.parquet(f"{work}/scaling_stats"),
        "skipped_files": validate_sources(spark, data_dir).where("status <> 'ok'"),
        "quarantined_lines": spark.read.parquet(f"{work}/quarantine"),
    }
    return publish(spark, tables, out_dir or f"{shared_dir(spark)}/touchline/published")


def write_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table as header CSV files and return them read back
    as text, after checking that re-typing the text gives the same rows."""
    table = process_matches(spark, data_dir)
    out = run_dir(spark, "processed_csv")
    write_csv(table, out)
    text = read_csv_text(spark, out, table.columns)
    retyped = text.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in table.dtypes])
    if not row_differences(retyped, table).isEmpty():
        raise ValueError(f"CSV round trip of {out} does not reproduce the processed table")
    return text


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed matches with their 1-based position in (Date nulls last,
    file_id, line_no) order."""
    p = _matches(spark, data_dir).select(*KEY, "Date")
    return global_position(p, [F.col("Date").asc_nulls_last(), "file_id", "line_no"])


# ---------------------------------------------------------------- features

def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win, away win and draw flags of every processed match."""
    return flags_of(_matches(spark, data_dir)).select(*KEY, "HomeTeamWin", "AwayTeamWin", "Draw")


def season_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of every processed match."""
    return _matches(spark, data_dir).select(*KEY, F.year("Date").alias("Season"))


def _rolling_job(spark, data_dir, rates, columns):
    rolled = feat.add_rolling(_flagged(spark, data_dir), rates=rates)
    return rolled.select(*KEY, *columns)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' venue win rate over their last 3, 5 and 10 matches."""
    cols = [f"{s}TeamForm_{n}" for n in ROLLING_WINDOWS for s in ("Home", "Away")]
    return _rolling_job(spark, data_dir, ("Form",), cols)


def rolling_scoring_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' venue mean goals scored over their last 3, 5 and 10 matches."""
    cols = [f"{s}TeamScoringRate_{n}" for n in ROLLING_WINDOWS for s in ("Home", "Away")]
    return _rolling_job(spark, data_dir, ("ScoringRate",), cols)


def rolling_conceding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' venue mean goals conceded over their last 3, 5 and 10 matches."""
    cols = [f"{s}TeamConcedingRate_{n}" for n in ROLLING_WINDOWS for s in ("Home", "Away")]
    return _rolling_job(spark, data_dir, ("ConcedingRate",), cols)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 rolling features in one job."""
    return _rolling_job(spark, data_dir, feat.RATES, ROLLING_FEATURES)


def rolling_form_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 rolling features from each club's matches dated strictly before."""
    return feat.add_rolling(_flagged(spark, data_dir), earlier_days=True).select(*KEY, *ROLLING_FEATURES)


def head_to_head_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history summary of every ordered pairing."""
    return h2h_stats(flags_of(_matches(spark, data_dir)))


def join_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairing's whole-history summary on every processed match."""
    return attach_h2h(_flagged(spark, data_dir)).select(*KEY, *H2H_COLUMNS)


def season_home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's home record per calendar year."""
    return season_stats_of(flags_of(_matches(spark, data_dir)))


def join_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' home record of the match's calendar year."""
    return attach_season(_flagged(spark, data_dir)).select(
        *KEY, "Season", "SeasonHomeGoals", "SeasonHomeWinRate", "SeasonAwayGoals", "SeasonAwayWinRate")


def head_to_head_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairing's summary over matches dated strictly before each match."""
    return head_to_head_before(_flagged(spark, data_dir)).select(*KEY, *H2H_COLUMNS)


def season_stats_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' home record of the year, counting only earlier dates."""
    return season_stats_before(_flagged(spark, data_dir)).select(
        *KEY, "Season", "SeasonHomeGoals", "SeasonHomeWinRate", "SeasonAwayGoals", "SeasonAwayWinRate")


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, flags and the 31 unscaled features with nulls replaced by 0."""
    t = feat.filled(feat.unscaled_features(_processed(spark, data_dir)))
    return t.select(*KEY, "FTHG", "FTAG", *feat.FLAGS, *MODEL_FEATURES)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature columns in table order (a schema-only job)."""
    cols = feat.unscaled_features(_matches(spark, data_dir)).columns
    return feature_positions(spark, cols)


def _engineered(spark: SparkSession, data_dir: str, name: str):
    """Process and engineer into one run folder; returns (features, folder)."""
    out = run_dir(spark, name)
    processed = proc.process_matches(_feeds(spark, data_dir), out)
    return feat.engineer_features(processed, out), out


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scaled feature table (statistics saved beside it)."""
    return _engineered(spark, data_dir, "engineer_features")[0]


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 zero-filled features z-scored with the population deviation."""
    return engineer_features(spark, data_dir).select(*KEY, *MODEL_FEATURES)


def scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation, min and max of each model feature."""
    _, out = _engineered(spark, data_dir, "scaling_stats")
    return spark.read.parquet(f"{out}/scaling_stats")


def scaling_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feature's scaling statistics settle as years are added, from stored yearly moments."""
    out = run_dir(spark, "yearly_moments")
    feat.store_yearly_moments(feat.unscaled_features(_processed(spark, data_dir)), out)
    return feat.yearly_scaling_stats(spark, out)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, 31 scaled features in model order, and Target."""
    return mdl.training_set(engineer_features(spark, data_dir))


def target_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target (home side scored more, missing goals read as 0) per processed match."""
    return mdl.target_label(_matches(spark, data_dir)).select(*KEY, "Target")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible exact 80/20 split of the training table."""
    return mdl.train_test_split(training_set(spark, data_dir)).select(*KEY, "split")


def _fitted(spark: SparkSession, data_dir: str, name: str):
    features, out = _engineered(spark, data_dir, name)
    split = materialize(mdl.train_test_split(mdl.training_set(features)), run_dir(spark, "split"))
    model = mdl.fit_classifier(split.where(F.col("split") == "train"), MODEL_FEATURES, training_params(spark))
    return model, split, out


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train rows; Target, prob and prediction of each test row."""
    model, split, out = _fitted(spark, data_dir, "train_classifier")
    mdl.save_model(model, spark.read.parquet(f"{out}/scaling_stats"), f"{out}/model")
    return mdl.score(model, split.where(F.col("split") == "test"), [*KEY, "Target"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 on the test rows."""
    return mdl.classification_metrics(train_classifier(spark, data_dir))


def label_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away probabilities and predicted winner of each test row."""
    return mdl.label_outcome(train_classifier(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five Target-stratified folds of the train rows."""
    split = mdl.train_test_split(training_set(spark, data_dir))
    return mdl.folds(split.where(F.col("split") == "train")).select(*KEY, "Target", "fold")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy on the train rows."""
    split = mdl.train_test_split(training_set(spark, data_dir))
    with_folds = materialize(mdl.folds(split.where(F.col("split") == "train")), run_dir(spark, "folds"))
    return mdl.cross_validate(with_folds, MODEL_FEATURES, training_params(spark))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold accuracy and twice its population deviation."""
    return mdl.cv_summary(cross_validate(spark, data_dir))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save model, feature order and scaling statistics; reload and score the
    test rows with the reloaded model."""
    model, split, out = _fitted(spark, data_dir, "score_saved_model")
    stats = spark.read.parquet(f"{out}/scaling_stats")
    mdl.save_model(model, stats, f"{out}/model")
    saved = mdl.SavedModel(spark, f"{out}/model")
    if saved.features != MODEL_FEATURES:
        raise ValueError("reloaded feature order differs from the saved one")
    return saved.score(split.where(F.col("split") == "test")).select(*KEY, "prob")


def train_and_evaluate(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on 80%, evaluate on 20% and by 5-fold CV, save the model in
    ``model_dir`` (default: the run's own folder)."""
    features, out = _engineered(spark, data_dir, "train_and_evaluate")
    stats = spark.read.parquet(f"{out}/scaling_stats")
    return mdl.train_and_evaluate(mdl.training_set(features), model_dir or f"{out}/model", stats, training_params(spark))


# ---------------------------------------------------------------- fixtures

def _trained(spark: SparkSession, data_dir: str, name: str, evaluate: bool = False):
    """Process, engineer, train once and save; with ``evaluate`` also cross-validate
    and write the metrics. Returns (feeds, processed, model folder, run folder)."""
    feeds = _feeds(spark, data_dir)
    out = run_dir(spark, name)
    processed = proc.process_matches(feeds, out)
    features = feat.engineer_features(processed, out)
    stats = spark.read.parquet(f"{out}/scaling_stats")
    if evaluate:
        mdl.train_and_evaluate(mdl.training_set(features), f"{out}/model", stats, training_params(spark)) \
            .write.mode("overwrite").parquet(f"{out}/metrics")
    else:
        split = mdl.train_test_split(mdl.training_set(features))
        model = mdl.fit_classifier(split.where(F.col("split") == "train"), MODEL_FEATURES, training_params(spark))
        mdl.save_model(model, stats, f"{out}/model")
    return feeds, processed, f"{out}/model", out


def featurize_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 scaled features of each upcoming fixture from earlier history."""
    feeds = _feeds(spark, data_dir)
    out = run_dir(spark, "featurize_fixtures")
    processed = proc.process_matches(feeds, out)
    feat.engineer_features(processed, out)
    stats = spark.read.parquet(f"{out}/scaling_stats")
    return featurized_fixtures(feeds, processed, stats, state_dir=f"{out}/states")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurised fixtures projected to the saved model's feature order."""
    feeds, processed, model_dir, out = _trained(spark, data_dir, "align_features")
    saved_names = mdl.SavedModel(spark, model_dir).features
    stats = spark.read.parquet(f"{model_dir}/scaling_stats")
    fx = featurized_fixtures(feeds, processed, stats, state_dir=f"{out}/states")
    return mdl.align_features(fx, saved_names)


def _predict(feeds, processed, model_dir: str, out: str) -> DataFrame:
    from touchline.plans.fixtures import predict_fixtures as predict
    spark = feeds.spark
    predict(feeds, processed, model_dir, f"{out}/states").write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def predict_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every upcoming fixture with the saved classifier."""
    feeds, processed, model_dir, out = _trained(spark, data_dir, "predict_fixtures")
    return _predict(feeds, processed, model_dir, out)


def forecast_schedule(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Forecast the current fixture schedule with the model that an earlier
    ``train_and_evaluate`` saved in ``model_dir``; nothing is trained."""
    saved = mdl.SavedModel(spark, model_dir)
    out = run_dir(spark, "forecast_schedule")
    schedule = latest_fixture_schedule(spark, data_dir)
    return materialize(forecast(schedule, _processed(spark, data_dir), saved, f"{out}/states"), f"{out}/predictions")


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feeds to predictions: process, engineer, train and evaluate, score.

    Each stage reads what the previous one wrote; a failing stage raises and
    nothing after it runs.
    """
    feeds, processed, model_dir, out = _trained(spark, data_dir, "end_to_end", evaluate=True)
    return _predict(feeds, processed, model_dir, out)


def fixtures_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures where a club has no earlier match at that venue."""
    return no_history(_feeds(spark, data_dir), _processed(spark, data_dir))


def latest_fixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fixture pairing with its most recently delivered date."""
    f = _feeds(spark, data_dir)
    return profiles.latest_fixture_schedule(
        catalog.typed_fixture_scan(f.fixture_lines, f.season_files, keep_loaded_at=True))


# ---------------------------------------------------------------- point in time

def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from earlier dates only; scaled with training-row statistics."""
    return _pit(spark, data_dir, "point_in_time_features")[0]


def _pit(spark: SparkSession, data_dir: str, name: str):
    out = run_dir(spark, name)
    processed = proc.process_matches(_feeds(spark, data_dir), out)
    filled = feat.filled(feat.point_in_time_unscaled(processed))
    filled.write.mode("overwrite").parquet(f"{out}/pit_unscaled")
    base = spark.read.parquet(f"{out}/pit_unscaled")
    split = mdl.chronological_split(base.select(*KEY, "Date")).select(*KEY, "split")
    train_rows = base.join(split.where(F.col("split") == "train"), KEY, "left_semi")
    table, stats = feat.scale_table(base, stats_source=train_rows)
    stats.write.mode("overwrite").parquet(f"{out}/scaling_stats")
    table.write.mode("overwrite").parquet(f"{out}/pit_features")
    return spark.read.parquet(f"{out}/pit_features"), out


def point_in_time_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate on point-in-time features with a chronological hold-out."""
    table, out = _pit(spark, data_dir, "point_in_time_train")
    stats = spark.read.parquet(f"{out}/scaling_stats")
    training = mdl.target_label(table).select(*KEY, "Date", *MODEL_FEATURES, "Target")
    return mdl.train_and_evaluate(training, f"{out}/model", stats, training_params(spark), chronological=True)


def model_vs_bookmaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, bookmaker and base rate on the same held-out matches, by year."""
    table, out = _pit(spark, data_dir, "model_vs_bookmaker")
    training = mdl.target_label(table).select(*KEY, "Date", *MODEL_FEATURES, "Target")
    split = materialize(mdl.chronological_split(training), run_dir(spark, "split"))
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    model = mdl.fit_classifier(train, MODEL_FEATURES, training_params(spark))
    processed = spark.read.parquet(f"{out}/processed").where("FTHG is not null and FTAG is not null")
    scored = mdl.score(model, test, [*KEY, "Date", "Target"]).join(
        processed.select(*KEY, "B365H", "B365D", "B365A"), KEY)
    return insight.brier_by_year(scored, train.agg(F.avg("Target")).first()[0])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy that each feature's values are worth to the saved model."""
    model, split, out = _fitted(spark, data_dir, "feature_importance")
    mdl.save_model(model, spark.read.parquet(f"{out}/scaling_stats"), f"{out}/model")
    return insight.feature_importance(mdl.SavedModel(spark, f"{out}/model").model, split.where(F.col("split") == "test"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of upcoming fixtures lie from those of past matches."""
    feeds, matches, out = _feeds(spark, data_dir), _processed(spark, data_dir), run_dir(spark, "feature_drift")
    history = materialize(feat.filled(feat.unscaled_features(matches)).select(*MODEL_FEATURES), f"{out}/history")
    dated = dated_fixtures(feeds.fixture_lines, feeds.season_files)
    fixtures = feat.attach_history(dated, feat.history_states(matches, out_dir=f"{out}/states", since=feat.first_date(dated)))
    upcoming = materialize(fixtures.fillna(0, subset=MODEL_FEATURES).select(*MODEL_FEATURES), f"{out}/fixtures")
    return insight.feature_drift(history, upcoming, MODEL_FEATURES)


# ---------------------------------------------------------------- profiles

def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club spellings that differ only in case, blanks or Unicode form."""
    f = _feeds(spark, data_dir)
    return profiles.team_name_variants(f.match_lines, f.player_lines)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division: how many hours after the match its lines arrive."""
    f = _feeds(spark, data_dir)
    typed = catalog.typed_match_scan(f.match_lines, f.season_files, keep_raw=True)
    return profiles.lateness_quantiles(typed)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every unscaled model feature."""
    return profiles.feature_deciles(fill_numeric(spark, data_dir), MODEL_FEATURES)


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year: lines and approximate distinct ordered pairings."""
    return profiles.approx_distinct_pairs(_processed(spark, data_dir))


def hot_team_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs holding at least 1% of the home or away rows."""
    return profiles.hot_teams(_processed(spark, data_dir))


def current_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's latest rolling rates at each venue."""
    return profiles.current_team_form(_processed(spark, data_dir))


def ema_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted venue form with spans 3, 5 and 10."""
    from touchline.operators.ema import add_ema_form
    return add_ema_form(_flagged(spark, data_dir)).select(
        *KEY, *[f"{s}EmaForm_{n}" for n in ROLLING_WINDOWS for s in ("Home", "Away")])
