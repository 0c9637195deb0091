"""Model features: alphabetical codes for route and weekday, and the hash holdout.

Codes are fitted with ``StringIndexer`` in alphabetical order on all clean
departures and used as plain numbers (the indexer's nominal metadata is
dropped, so trees split them as ordered values, not categories).  A label the
encoder has not seen is an error when scoring; callers split such rows off
first with :func:`known_rows`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.operators.ingest import ROWS_PER_TASK, with_clean
from railyard.operators.topk import seeded_hash

# Hex digests below this bound form the test side: 0x33333333 / 2^32 = 20%.
TEST_BOUND = "33333333"

DEMAND_FEATURES = ["departure_hour", "day_of_week_num", "month", "is_weekend", "is_holiday",
                   "distance_km", "num_coaches", "route_encoded"]
DELAY_FEATURES = ["departure_hour", "day_of_week_num", "month", "is_weekend", "is_holiday",
                  "occupancy_pct", "num_coaches", "platform_number", "route_encoded"]
COACH_FEATURES = ["route_encoded", "departure_hour", "month", "is_weekend", "is_holiday"]


def is_test(train_id: Column, seed: int = 42) -> Column:
    """True when the seeded MD5 of ``seed:train_id`` sorts before the 20% bound."""
    return seeded_hash(seed, train_id) < F.lit(TEST_BOUND)


def holdout_split(dep: DataFrame, seed: int = 42) -> DataFrame:
    """train_id and its side of the 80/20 split, independent of order and partitioning."""
    return dep.select("train_id", is_test(F.col("train_id"), seed).alias("is_test"))


@dataclass
class FeatureEncoder:
    """Fitted route and weekday codes."""

    route: StringIndexerModel
    day: StringIndexerModel

    @classmethod
    def fit(cls, dep: DataFrame) -> "FeatureEncoder":
        """Fit alphabetical codes on the distinct route ids and weekday names of ``dep``."""
        def indexer(src, dst):
            return StringIndexer(inputCol=src, outputCol=dst, stringOrderType="alphabetAsc",
                                 handleInvalid="error")
        route = indexer("route_id", "__route_code").fit(dep.select("route_id"))
        day = indexer("day_of_week", "__day_code").fit(dep.select("day_of_week"))
        return cls(route, day)

    @property
    def routes(self) -> list[str]:
        return list(self.route.labels)

    @property
    def days(self) -> list[str]:
        return list(self.day.labels)

    def stages(self) -> list:
        """Pipeline stages that add integer ``route_encoded`` and ``day_of_week_num``."""
        as_numbers = SQLTransformer(statement=(
            "SELECT * EXCEPT (__route_code, __day_code), CAST(__route_code AS INT) AS route_encoded, "
            "CAST(__day_code AS INT) AS day_of_week_num FROM __THIS__"
        ))
        return [self.route, self.day, as_numbers]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the codes; ``df`` must hold only known labels."""
        return PipelineModel(self.stages()).transform(df)

    def route_codes(self, spark) -> DataFrame:
        """The route code table (route_id, route_encoded)."""
        return spark.createDataFrame(list(enumerate(self.routes)), "route_encoded int, route_id string")


def known_rows(df: DataFrame, routes: list[str], days: list[str] | None = None) -> Column:
    """Condition selecting rows whose route (and weekday) the encoder knows."""
    cond = F.col("route_id").isin(routes)
    if days is not None:
        cond = cond & F.col("day_of_week").isin(days)
    return cond


def encode_features(dep: DataFrame, encoder: FeatureEncoder | None = None) -> DataFrame:
    """train_id with its route_encoded and day_of_week_num codes."""
    encoder = encoder or FeatureEncoder.fit(dep)
    return encoder.transform(dep.select("train_id", "route_id", "day_of_week")).select(
        "train_id", "route_encoded", "day_of_week_num"
    )


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with every listed column non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def stable_layout(df: DataFrame, key: str = "train_id") -> DataFrame:
    """Fix partitioning and in-partition order so seeded fits repeat exactly.

    Large tables get more partitions, so that what a task keeps and reads in
    every pass of a fit stays small.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), math.ceil(df.count() / ROWS_PER_TASK))
    return df.repartition(n, key).sortWithinPartitions(key)


# Reference SQL: alphabetical 0-based codes over all clean rows, and the hash split.
ENCODE_FEATURES_SQL = with_clean("""
WITH r AS (SELECT route_id, CAST(row_number() OVER (ORDER BY route_id) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT route_id FROM clean)),
d AS (SELECT day_of_week, CAST(row_number() OVER (ORDER BY day_of_week) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT day_of_week FROM clean))
SELECT c.train_id, r.code AS route_encoded, d.code AS day_of_week_num
FROM clean c JOIN r ON r.route_id = c.route_id JOIN d ON d.day_of_week = c.day_of_week
""")

HOLDOUT_SPLIT_SQL = with_clean(
    f"SELECT train_id, md5('42:' || CAST(train_id AS VARCHAR)) < '{TEST_BOUND}' AS is_test FROM clean"
)
