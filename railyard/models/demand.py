"""Passenger demand forest: MLlib random forest regression on eight features.

Fitted on the 80% training side of the hash split.  Predictions are
truncated to whole passengers when reported as demand.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.models.features import (
    DEMAND_FEATURES, FeatureEncoder, complete_rows, is_test, known_rows,
)

# Forest size and shape: 150 trees of depth at most 10, at least 4 rows per
# leaf, every feature considered at each split, seed 42.
FOREST = dict(numTrees=150, maxDepth=10, minInstancesPerNode=4, featureSubsetStrategy="all", seed=42)

# Execution settings that change speed, not the model: node-id caching and the
# memory for split statistics (more nodes split per pass over the data).
TRAINING = dict(cacheNodeIds=True, maxMemoryInMB=512)

# Rows of equal features are gathered as far as at least this many points are
# left to draw each tree's bootstrap sample from.
POINTS = 1_000_000

_RAW = [c for c in DEMAND_FEATURES if c not in ("route_encoded", "day_of_week_num")]


@dataclass
class DemandModel:
    """A fitted demand pipeline (codes, assembler, forest) and the codes it knows."""

    pipeline: PipelineModel
    encoder: FeatureEncoder

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (untruncated); rows must have known labels and full features."""
        return self.pipeline.transform(rows).drop("features")

    def known(self, rows: DataFrame) -> DataFrame:
        return rows.where(known_rows(rows, self.encoder.routes, self.encoder.days))

    def importances(self) -> list[float]:
        return list(self.pipeline.stages[-1].featureImportances.toArray())

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "DemandModel":
        pipeline = PipelineModel.load(path)
        return cls(pipeline, FeatureEncoder(pipeline.stages[0], pipeline.stages[1]))


def demand_rows(dep: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Model rows: encoded clean departures with the label and all features non-null."""
    rows = complete_rows(dep, ["passenger_count", "route_id", "day_of_week", *_RAW])
    return rows.withColumn("is_test", is_test(F.col("train_id")))


def training_points(train: DataFrame) -> tuple[DataFrame, int]:
    """The training rows gathered into weighted points, and the number of rows.

    A point holds rows of equal features with their mean passengers; ``weight``
    is their number.  No split can part such rows, so their mean and number
    give every split the same gain and every leaf the same value as the rows
    themselves.  Hours, weekdays, months, coaches and routes are few, so the
    points stop growing with the table.  While they are fewer than ``POINTS``,
    the rows of a feature set are dealt by train_id into several points.
    """
    features = ["route_id", "day_of_week", *_RAW]
    rows, sets = train.agg(F.count("*"), F.approx_count_distinct(F.struct(*features))).first()
    parts = math.ceil(POINTS / max(sets, 1))
    keys = [*features, "part"]
    points = train.withColumn("part", F.pmod(F.xxhash64("train_id"), F.lit(parts))).groupBy(*keys).agg(
        F.avg("passenger_count").alias("passenger_count"), F.count("*").cast("double").alias("weight"))
    # Every partition sends the statistics of all trees' nodes once per level, so
    # partitions are few.  Their number and order depend on the rows alone, so
    # that seeded fits repeat exactly.
    most = min(rows, sets * parts)
    slices = max(1, min(math.ceil(most / 10_000), 24), most // 200_000)
    return points.repartition(slices, *keys).sortWithinPartitions(*keys), rows


def fit_demand_model(dep: DataFrame, encoder: FeatureEncoder | None = None, **overrides) -> DemandModel:
    """Fit codes on all of ``dep`` and the forest on its training rows."""
    encoder = encoder or FeatureEncoder.fit(dep)
    points, rows = training_points(demand_rows(dep, encoder).where(~F.col("is_test")))
    assembler = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features")
    encoded = assembler.transform(encoder.transform(points))
    settings = {**FOREST, **TRAINING, **overrides}
    # A leaf's least number of rows, as a share of all rows because points are weighted.
    least = settings.pop("minInstancesPerNode")
    forest = RandomForestRegressor(labelCol="passenger_count", featuresCol="features", weightCol="weight",
                                   minWeightFractionPerNode=min((least - 0.5) / max(rows, 1), 0.499), **settings)
    fitted = forest.fit(encoded)
    return DemandModel(PipelineModel([*encoder.stages(), assembler, fitted]), encoder)


def holdout_predictions(model: DemandModel, dep: DataFrame) -> DataFrame:
    """Test-side rows with label and untruncated prediction."""
    test = demand_rows(dep, model.encoder).where(F.col("is_test"))
    return model.predict(model.known(test)).select("train_id", "passenger_count", "prediction")


def predict_demand(model: DemandModel, dep: DataFrame) -> DataFrame:
    """Truncated predicted demand for every departure with full, known features."""
    rows = model.known(complete_rows(dep, ["route_id", "day_of_week", *_RAW]))
    return model.predict(rows).select("train_id", F.col("prediction").cast("int").alias("predicted_demand"))


def feature_importance(model: DemandModel, spark) -> DataFrame:
    """Impurity importance of each demand feature, largest first."""
    pairs = list(zip(DEMAND_FEATURES, model.importances()))
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
        "feature string, importance double, rank int",
    )
