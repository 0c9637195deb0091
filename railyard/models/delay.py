"""Delay classifier: MLlib gradient-boosted trees for a delay above five minutes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import calendar as cal
from railyard.operators.enrich import with_holiday
from railyard.operators.ingest import normalise_route
from railyard.models.features import (
    DELAY_FEATURES, FeatureEncoder, complete_rows, is_test, known_rows, stable_layout,
)

# Boosting size and shape: 100 rounds of depth-4 trees at learning rate 0.1, seed 42.
BOOSTING = dict(maxIter=100, maxDepth=4, stepSize=0.1, seed=42, maxBins=64)

# Execution settings that change speed, not the model.  The trees are shallow,
# so re-walking them is cheaper than caching and checkpointing node ids.
TRAINING = dict(cacheNodeIds=False, maxMemoryInMB=512)

# Minutes of delay above which a departure counts as delayed.
DELAYED_ABOVE = 5

_RAW = [c for c in DELAY_FEATURES if c not in ("route_encoded", "day_of_week_num")]


@dataclass
class DelayModel:
    """A fitted delay pipeline and the codes it knows."""

    pipeline: PipelineModel
    encoder: FeatureEncoder

    def probability(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` of the delayed class and ``prediction`` (probability > 0.5)."""
        out = self.pipeline.transform(rows)
        prob = vector_to_array(F.col("probability"))[1]
        return out.withColumn("probability", prob).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        ).drop("features", "rawPrediction")

    def known(self, rows: DataFrame) -> DataFrame:
        return rows.where(known_rows(rows, self.encoder.routes, self.encoder.days))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "DelayModel":
        pipeline = PipelineModel.load(path)
        return cls(pipeline, FeatureEncoder(pipeline.stages[0], pipeline.stages[1]))


def delay_rows(dep: DataFrame) -> DataFrame:
    """Model rows: delay and all features non-null, with the label and split side."""
    rows = complete_rows(dep, ["delay_minutes", "route_id", "day_of_week", *_RAW])
    return rows.withColumns({
        "delayed": (F.col("delay_minutes") > DELAYED_ABOVE).cast("int"),
        "is_test": is_test(F.col("train_id")),
    })


def fit_delay_model(dep: DataFrame, encoder: FeatureEncoder | None = None, **overrides) -> DelayModel:
    """Fit codes on all of ``dep`` and the boosted trees on its training rows."""
    encoder = encoder or FeatureEncoder.fit(dep)
    train = delay_rows(dep).where(~F.col("is_test"))
    train = stable_layout(train.select("train_id", "route_id", "day_of_week", "delayed", *_RAW))
    assembler = VectorAssembler(inputCols=DELAY_FEATURES, outputCol="features")
    encoded = assembler.transform(encoder.transform(train)).withColumn("delayed", F.col("delayed").cast("double"))
    gbt = GBTClassifier(labelCol="delayed", featuresCol="features", **{**BOOSTING, **TRAINING, **overrides})
    fitted = gbt.fit(encoded)
    return DelayModel(PipelineModel([*encoder.stages(), assembler, fitted]), encoder)


def holdout_scores(model: DelayModel, dep: DataFrame) -> DataFrame:
    """Test-side rows: label, probability of delay and prediction."""
    test = delay_rows(dep).where(F.col("is_test"))
    return model.probability(model.known(test)).select("train_id", "delayed", "probability", "prediction")


def delay_probability(model: DelayModel, dep: DataFrame) -> DataFrame:
    """Probability of a delay above five minutes for every departure with full, known features."""
    rows = model.known(complete_rows(dep, ["route_id", "day_of_week", *_RAW]))
    return model.probability(rows).select("train_id", "probability")


def service_delay_features(timetable: DataFrame, expected: DataFrame, holidays: DataFrame) -> DataFrame:
    """Delay-model features for planned services.

    Calendar and holiday flags come from the service date; occupancy is the
    service's noise-free expected occupancy (``expected`` holds service_id and
    expected_occupancy, see ``operators.enrich.expected_demand``).
    """
    svc = timetable.withColumn("route_id", normalise_route(F.col("route_id")))
    svc = with_holiday(svc, holidays, "service_date")
    d = F.col("service_date")
    svc = svc.withColumns({
        "day_of_week": cal.day_name(d),
        "month": F.month(d),
        "is_weekend": cal.is_weekend(d),
    })
    return svc.join(expected.select("service_id", F.col("expected_occupancy").alias("occupancy_pct")),
                    "service_id", "inner")


def timetable_delay_risk(model: DelayModel, features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Probability of a delay above five minutes per planned service, and the services without one.

    The second table names the reason: a route that the model does not know,
    or a missing coach count, occupancy or other feature.
    """
    known = F.coalesce(known_rows(features, model.encoder.routes, model.encoder.days), F.lit(False))
    reason = F.when(~known, "unknown_route")
    for column in _RAW:
        reason = reason.when(F.col(column).isNull(), f"missing_{column}")
    marked = features.withColumn("reason", reason)
    scored = model.probability(marked.where("reason IS NULL"))
    risk = scored.select("service_id", "route_id", "service_date", "departure_hour", "probability",
                         (F.col("probability") > 0.5).cast("int").alias("likely_delayed"))
    return risk, marked.where("reason IS NOT NULL").select("service_id", "route_id", "service_date", "reason")
