"""Coach sizing: ordinary least squares of passengers on slot features, and the sizing rule.

The fit is one distributed aggregation: every feature and the label are
integers, so the cross-product sums (the normal equations) are exact longs
summed by Spark with partial aggregation.  Only the 6 x 6 system reaches the
driver, where it is centred exactly with Python integers and solved for the
minimum-norm slopes, as centred least squares does; the intercept follows from
the means.  Predictions are a linear column expression, so scoring stays in
generated code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.joins import broadcast_if_small
from railyard.functions.numeric import round_half_even
from railyard.models.features import COACH_FEATURES, FeatureEncoder, complete_rows
from railyard.operators.ingest import normalise_route

# Sizing rule: plan for 85% load at 60 seats a coach, between 8 and 24 coaches.
TARGET_LOAD = 0.85
SEATS_PER_COACH = 60
MIN_COACHES = 8
MAX_COACHES = 24

TERMS = ["intercept", *COACH_FEATURES]


@dataclass
class CoachModel:
    """Least-squares coefficients and the route codes they were fitted with."""

    intercept: float
    coefficients: dict[str, float]
    routes: list[str]
    rows: int

    def prediction(self, features: dict[str, Column]) -> Column:
        """The model's prediction from feature columns keyed by feature name."""
        out = F.lit(self.intercept)
        for name in COACH_FEATURES:
            out = out + F.lit(self.coefficients[name]) * features[name].cast("double")
        return out

    def route_codes(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(enumerate(self.routes)), "route_encoded int, route_id string")

    def terms(self, spark: SparkSession) -> DataFrame:
        """The fitted terms as rows (term, coefficient)."""
        vals = [("intercept", float(self.intercept))] + [(n, float(self.coefficients[n])) for n in COACH_FEATURES]
        return spark.createDataFrame(vals, "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        doc = json.dumps({"intercept": self.intercept, "coefficients": self.coefficients,
                          "routes": self.routes, "rows": self.rows})
        spark.createDataFrame([(doc,)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CoachModel":
        doc = json.loads(spark.read.json(path).first()["model"])
        return cls(doc["intercept"], doc["coefficients"], doc["routes"], doc["rows"])


def _solve(n: int, sx: list[int], sy: int, sxx: list[list[int]], sxy: list[int]) -> tuple[float, list[float]]:
    """Minimum-norm centred least squares from exact integer sums."""
    k = len(sx)
    # n^2 x covariance, exact in integers, scaled to doubles only at the end.
    cxx = np.array([[float(Fraction(n * sxx[i][j] - sx[i] * sx[j], n * n)) for j in range(k)] for i in range(k)])
    cxy = np.array([float(Fraction(n * sxy[i] - sx[i] * sy, n * n)) for i in range(k)])
    slopes, *_ = np.linalg.lstsq(cxx, cxy, rcond=1e-12)
    intercept = (sy - float(np.dot(slopes, np.array(sx, dtype=float)))) / n
    return float(intercept), [float(b) for b in slopes]


def fit_coach_model(dep: DataFrame, encoder: FeatureEncoder | None = None) -> CoachModel:
    """Least squares of passenger_count on route code, hour, month, weekend and holiday."""
    encoder = encoder or FeatureEncoder.fit(dep)
    raw = [c for c in COACH_FEATURES if c != "route_encoded"]
    rows = complete_rows(dep, ["passenger_count", "route_id", *raw]).select("route_id", "passenger_count", *raw)
    codes = broadcast_if_small(encoder.route_codes(dep.sparkSession))
    x = rows.join(codes, "route_id", "inner")
    cols = [F.col(c).cast("long") for c in COACH_FEATURES]
    y = F.col("passenger_count").cast("long")
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(cols[i]).alias(f"sx{i}") for i in range(k)]
    aggs += [F.sum(cols[i] * cols[j]).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(cols[i] * y).alias(f"sxy{i}") for i in range(k)]
    s = x.agg(*aggs).first().asDict()
    n = int(s["n"])
    if n == 0:
        raise ValueError("no complete rows to fit the coach model on")
    sx = [int(s[f"sx{i}"]) for i in range(k)]
    sxx = [[int(s[f"sxx{min(i, j)}_{max(i, j)}"]) for j in range(k)] for i in range(k)]
    sxy = [int(s[f"sxy{i}"]) for i in range(k)]
    intercept, slopes = _solve(n, sx, int(s["sy"]), sxx, sxy)
    return CoachModel(intercept, dict(zip(COACH_FEATURES, slopes)), encoder.routes, n)


def sized(demand: Column) -> tuple[Column, Column, Column]:
    """(d, recommended_coaches, expected_occupancy) from a raw model prediction.

    d is the prediction floored at 0; coaches = ceil(d / 0.85 / 60) clamped to
    8..24; occupancy = d / (coaches x 60) x 100, rounded half to even to 1 decimal.
    """
    d = F.when(demand.isNotNull(), F.greatest(F.lit(0.0), demand))
    coaches = F.least(F.greatest(F.ceil(d / TARGET_LOAD / SEATS_PER_COACH), F.lit(MIN_COACHES)), F.lit(MAX_COACHES))
    coaches = coaches.cast("int")
    occ = round_half_even(d / (coaches * SEATS_PER_COACH) * 100, 1)
    return d, coaches, occ


def with_codes(model: CoachModel, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (known routes with ``route_encoded``, unknown-route rows)."""
    codes = broadcast_if_small(model.route_codes(df.sparkSession))
    known = df.join(codes, "route_id", "inner")
    unknown = df.join(codes, "route_id", "left_anti")
    return known, unknown


def recommend_coaches(model: CoachModel, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Size each slot; returns (recommendations, slots with unknown routes)."""
    slots = slots.withColumn("route_id", normalise_route(F.col("route_id")))
    known, unknown = with_codes(model, slots)
    pred = model.prediction({
        "route_encoded": F.col("route_encoded"), "departure_hour": F.col("hour"), "month": F.col("month"),
        "is_weekend": F.col("is_weekend"), "is_holiday": F.col("is_holiday"),
    })
    d, coaches, occ = sized(pred)
    out = known.select(
        "slot_id", "route_id",
        d.cast("long").alias("predicted_demand"),
        coaches.alias("recommended_coaches"),
        occ.alias("expected_occupancy"),
    )
    return out, unknown


def bulk_recommend(model: CoachModel, dep: DataFrame) -> DataFrame:
    """Recommended coaches and the gap to the actual count for every eligible departure."""
    rows = complete_rows(dep, ["departure_hour", "month", "is_weekend", "is_holiday"])
    known, _ = with_codes(model, rows)
    _, coaches, _ = sized(model.prediction({c: F.col(c) for c in COACH_FEATURES}))
    return known.select(
        "train_id", "num_coaches",
        coaches.alias("recommended_coaches"),
        (coaches - F.col("num_coaches")).alias("coach_gap"),
    )
