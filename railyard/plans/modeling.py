"""Model jobs: fitting, scoring, forecasting and coach sizing over the tables under ``root``.

Models are fitted once per dataset (see ``railyard.models.store``) on the
unfiltered clean departures and shared by every job below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.models import allocation, backtest, coach, delay, demand, features, forecast, metrics, scoring
from railyard.models.store import ModelSet, contents_key, training_summary
from railyard.operators import topk
from railyard.operators.enrich import expected_demand
from railyard.operators.ingest import clean_departures
from railyard.operators.replanning import coach_reallocation as move_coaches
from railyard.plans import tables
from railyard.session import ensure_checkpoint_dir, scratch_path
from railyard.sources.sinks import write_table


def models_for(spark: SparkSession, root: str) -> ModelSet:
    """The shared model set of the clean departures under ``root``.

    A changed feed has another key, so its models are fitted anew.
    """
    key = tables.feed_key(spark, root)
    return ModelSet(tables.departures(spark, root), key, f"{ensure_checkpoint_dir(spark)}/models/{key}")


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical route and weekday codes per train."""
    m = models_for(spark, root)
    return features.encode_features(m.dep, m.encoder)


def holdout_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The 80/20 hash split of clean departures."""
    return features.holdout_split(tables.departures(spark, root), seed)


def fit_demand(spark: SparkSession, root: str) -> DataFrame:
    """Fit (once) the demand forest; its predictions for the held-out rows."""
    m = models_for(spark, root)
    return demand.holdout_predictions(m.demand, m.dep)


def predict_demand(spark: SparkSession, root: str) -> DataFrame:
    """Truncated predicted demand for every departure with complete features."""
    m = models_for(spark, root)
    return demand.predict_demand(m.demand, m.dep)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of the demand features."""
    return demand.feature_importance(models_for(spark, root).demand, spark)


def forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    """Forecast requests expanded to one feature row per day."""
    return forecast.forecast_grid(tables.raw(spark, root, "forecast_requests"), tables.raw(spark, root, "routes"))


def forecast_demand(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Predicted passengers per request and day; requests on unknown routes are written to
    ``rejected_path`` (default: a new folder under the checkpoint folder)."""
    scored, rejected = forecast.forecast_demand(models_for(spark, root).demand, forecast_grid(spark, root))
    write_table(rejected, rejected_path or scratch_path(spark, "rejected-requests"))
    return scored


def forecast_band(spark: SparkSession, root: str, k: float = 0.3) -> DataFrame:
    """Forecast with its spread band."""
    return forecast.forecast_band(forecast_demand(spark, root), k)


def forecast_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Forecast with capacity, occupancy and demand level."""
    return forecast.forecast_occupancy(forecast_demand(spark, root))


def demand_forecast(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet",
                    mode: str = "errorifexists") -> DataFrame:
    """The forecast job: grid, scores, band, occupancy and level, written as a table.

    The forecast goes to ``out`` (default: a new folder under the checkpoint
    folder) and requests on unknown routes to ``<out>_rejected``; the written
    forecast is returned.
    """
    table, rejected = forecast.demand_forecast(
        models_for(spark, root).demand, tables.raw(spark, root, "forecast_requests"), tables.raw(spark, root, "routes")
    )
    out = (out or scratch_path(spark, "forecast")).rstrip("/")
    write_table(table, out, fmt, mode)
    write_table(rejected, f"{out}_rejected", fmt, mode)
    if fmt == "csv":
        return spark.read.schema(table.schema).option("header", "true").csv(out)
    return spark.read.schema(table.schema).parquet(out)


def actual_vs_predicted(spark: SparkSession, root: str, n: int = 500, seed: int = 1) -> DataFrame:
    """Actual against predicted passengers for the repeatable sample."""
    m = models_for(spark, root)
    sample = topk.sample_departures(m.dep, n, seed)
    scored = demand.predict_demand(m.demand, sample)
    return sample.select("train_id", "passenger_count").join(scored, "train_id", "inner")


def fit_delay(spark: SparkSession, root: str) -> DataFrame:
    """Fit (once) the delay classifier; its scores for the held-out rows."""
    m = models_for(spark, root)
    return delay.holdout_scores(m.delay, m.dep)


def delay_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a delay above five minutes per departure."""
    m = models_for(spark, root)
    return delay.delay_probability(m.delay, m.dep)


def timetable_delay_risk(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Delay risk of every planned service, scored by the delay model at its expected occupancy.

    Services that the model can't score are written with a reason to
    ``rejected_path`` (default: a new folder under the checkpoint folder).
    """
    timetable, holidays = tables.raw(spark, root, "timetable"), tables.raw(spark, root, "holidays")
    expected = expected_demand(timetable, tables.raw(spark, root, "routes"), tables.raw(spark, root, "hour_profile"),
                               holidays)
    feats = delay.service_delay_features(timetable, expected, holidays)
    scored, rejected = delay.timetable_delay_risk(models_for(spark, root).delay, feats)
    write_table(rejected, rejected_path or scratch_path(spark, "rejected-services"))
    return scored


def fit_coach_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares terms of the coach model."""
    return models_for(spark, root).coach.terms(spark)


def recommend_coaches(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Coach recommendation per requested slot; slots on unknown routes are written to
    ``rejected_path`` (default: a new folder under the checkpoint folder)."""
    recs, rejected = coach.recommend_coaches(models_for(spark, root).coach, tables.raw(spark, root, "coach_slots"))
    write_table(rejected, rejected_path or scratch_path(spark, "rejected-slots"))
    return recs


def bulk_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Recommended coaches and gap for every departure."""
    m = models_for(spark, root)
    return coach.bulk_recommend(m.coach, m.dep)


def route_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Per-route allocation against the typical-slot recommendation."""
    m = models_for(spark, root)
    return allocation.route_allocation(m.coach, m.dep, tables.raw(spark, root, "routes"))


def timetable_coach_plan(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Coach plan for every planned service; services on unknown routes are written to
    ``rejected_path`` (default: a new folder under the checkpoint folder)."""
    plan, rejected = allocation.timetable_coach_plan(
        models_for(spark, root).coach, tables.raw(spark, root, "timetable"), tables.raw(spark, root, "holidays")
    )
    write_table(rejected, rejected_path or scratch_path(spark, "rejected-services"))
    return plan


def coach_reallocation(spark: SparkSession, root: str, short_path: str | None = None) -> DataFrame:
    """Spare coaches of planned services moved to services of the same date that need more.

    Services that stay short are written with their missing coaches to
    ``short_path`` (default: a new folder under the checkpoint folder).
    """
    moves, short = move_coaches(timetable_coach_plan(spark, root))
    write_table(short, short_path or scratch_path(spark, "short-services"))
    return moves


def models_of(spark: SparkSession, dep: DataFrame) -> ModelSet:
    """The models of just these clean departures, saved under the checkpoint folder and named by their contents.

    Later trains don't change the name, so they are scored without another fit.
    """
    key = contents_key(dep)
    return ModelSet(dep, key, f"{ensure_checkpoint_dir(spark)}/models/{key}")


def train_models_before(spark: SparkSession, root: str, cutoff: str, folder: str | None = None) -> str:
    """Fit the three models on the messages loaded before ``cutoff``, save them with their codes and return their folder.

    ``folder`` defaults to a new one under the checkpoint folder.
    """
    known = tables.raw(spark, root, "departures").where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    path = scratch_path(spark, "known-departures")
    write_table(clean_departures(known), path)
    folder = folder or scratch_path(spark, "models")
    models_of(spark, spark.read.parquet(path)).save(spark, folder)
    return folder


def score_new_departures(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00",
                         folder: str | None = None) -> DataFrame:
    """Demand, delay probability and coaches of the trains first heard of at or after ``cutoff``.

    ``folder`` holds the models that :func:`train_models_before` saved; they are
    loaded, never fitted.  Without one, a first run trains them now.
    """
    folder = (folder or train_models_before(spark, root, cutoff)).rstrip("/")
    time = F.lit(cutoff).cast("timestamp_ntz")
    old = tables.raw(spark, root, "departures").where(F.col("loaded_at") < time).select("train_id")
    new = tables.departures(spark, root).where(F.col("loaded_at") >= time).join(old, "train_id", "left_anti")
    return scoring.score_departures(new, demand.DemandModel.load(f"{folder}/demand"),
                                    delay.DelayModel.load(f"{folder}/delay"), coach.CoachModel.load(spark, f"{folder}/coach"))


def forecast_accuracy(spark: SparkSession, root: str, cutoff: str = "2024-09-01", out: str | None = None) -> DataFrame:
    """Forecasts of a model that knows only departures before ``cutoff``, against those that ran from then on.

    Written to ``out`` (default: a new folder under the checkpoint folder), with
    the mean errors at ``<out>_error`` and requests on routes that the model
    doesn't know at ``<out>_rejected``.
    """
    day = F.lit(cutoff).cast("date")
    dep = tables.departures(spark, root)
    model = models_of(spark, dep.where(F.col("date") < day)).demand
    scored, rejected = forecast.forecast_demand(model, forecast_grid(spark, root))
    found = backtest.forecast_accuracy(scored.where(F.col("date") >= day), dep.where(F.col("date") >= day))
    out = (out or scratch_path(spark, "forecast-accuracy")).rstrip("/")
    write_table(found, out)
    written = spark.read.schema(found.schema).parquet(out)
    write_table(backtest.forecast_error(written), f"{out}_error")
    write_table(rejected, f"{out}_rejected")
    return written


def train_models(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fit the three models once on the unfiltered clean departures and save them.

    Saves under ``folder`` (default: a new folder under the checkpoint folder)
    and returns one row per model with its kind and saved path.
    """
    m = models_for(spark, root)
    saved = m.save(spark, folder or scratch_path(spark, "models"))
    return training_summary(m, spark).join(saved, "model")


def model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Holdout quality of the demand and delay models, one row per (model, metric, class).

    Each model's holdout is scored once; the metric rows are unpivoted from
    the one-row and two-row metric tables with ``explode``.
    """
    m = models_for(spark, root)
    reg = metrics.regression_metrics(demand.holdout_predictions(m.demand, m.dep))
    reg_rows = reg.select(F.explode(F.array(
        F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
    )).alias("m"), "rows").select(
        F.lit("demand").alias("model"), "m.metric", F.lit("all").alias("class"), "m.value", "rows"
    )
    cls = metrics.classification_metrics(delay.holdout_scores(m.delay, m.dep))
    cls = cls.withColumn("rows", F.sum("support").over(Window.partitionBy()))

    def metric(name, value, cls_name=None):
        return F.struct(F.lit(name).alias("metric"), (F.lit(cls_name) if cls_name else F.col("class")).alias("class"),
                        value.cast("double").alias("value"))

    per_class = F.array(
        metric("precision", F.col("precision")), metric("recall", F.col("recall")),
        metric("f1", F.col("f1")), metric("support", F.col("support")),
        F.when(F.col("class") == metrics.CLASS_NAMES[1], metric("accuracy", F.col("accuracy"), "all")),
    )
    cls_rows = cls.select(F.explode(F.filter(per_class, lambda x: x.isNotNull())).alias("m"), "rows").select(
        F.lit("delay").alias("model"), "m.metric", "m.class", "m.value", "rows"
    )
    return reg_rows.unionByName(cls_rows)
