"""Fit each model once per dataset and share it between jobs.

Fitted models are kept in memory for the life of the Python process, keyed by
the contents of the dataset they were fitted on.  With a shared folder they are
also saved right after fitting, so that jobs in other processes load them
instead of fitting again.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.models.coach import CoachModel, fit_coach_model
from railyard.models.delay import DelayModel, fit_delay_model
from railyard.models.demand import DemandModel, fit_demand_model
from railyard.models.features import FeatureEncoder

_LOCK = threading.RLock()
_CACHE: dict[tuple[str, str], object] = {}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Give a completely written folder its final name; if another job was first, its folder stays."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = target(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target(path)):
        files.rename(target(draft), target(path))


def contents_key(dep: DataFrame) -> str:
    """A name for the rows of ``dep``, whatever their order and the files that hold them."""
    row = F.xxhash64(*dep.columns)
    n, one, two = dep.agg(F.count("*"), F.bit_xor(row), F.bit_xor(F.xxhash64(row, F.lit(1)))).first()
    return hashlib.sha256(f"{n}:{one}:{two}".encode()).hexdigest()


class ModelSet:
    """The encoder and the three models fitted on one clean departures table."""

    def __init__(self, dep: DataFrame, key: str, folder: str | None = None):
        """``key`` names the contents of ``dep``; ``folder`` is where its models are kept, if anywhere."""
        self.dep = dep
        self.key = key
        self.folder = folder

    def _get(self, kind: str, build):
        k = (kind, self.key)
        with _LOCK:
            if k not in _CACHE:
                _CACHE[k] = build()
            return _CACHE[k]

    def _kept(self, kind: str, fit, load, save):
        """The model from memory, else from the folder, else fitted and then saved there."""
        def build():
            if not self.folder:
                return fit()
            path = f"{self.folder}/{kind}"
            if exists(self.dep.sparkSession, path):
                return load(path)
            model, draft = fit(), f"{path}-{uuid.uuid4().hex[:12]}"
            save(model, draft)
            publish(self.dep.sparkSession, draft, path)
            return model
        return self._get(kind, build)

    @property
    def encoder(self) -> FeatureEncoder:
        return self._get("encoder", lambda: FeatureEncoder.fit(self.dep))

    @property
    def demand(self) -> DemandModel:
        return self._kept("demand", lambda: fit_demand_model(self.dep, self.encoder), DemandModel.load,
                          lambda model, path: model.save(path))

    @property
    def delay(self) -> DelayModel:
        return self._kept("delay", lambda: fit_delay_model(self.dep, self.encoder), DelayModel.load,
                          lambda model, path: model.save(path))

    @property
    def coach(self) -> CoachModel:
        spark = self.dep.sparkSession
        return self._kept("coach", lambda: fit_coach_model(self.dep, self.encoder),
                          lambda path: CoachModel.load(spark, path), lambda model, path: model.save(spark, path))

    def save(self, spark: SparkSession, folder: str) -> DataFrame:
        """Save all three models under ``folder``; one row per model with its path."""
        folder = folder.rstrip("/")
        self.demand.save(f"{folder}/demand")
        self.delay.save(f"{folder}/delay")
        self.coach.save(spark, f"{folder}/coach")
        return spark.createDataFrame(
            [("demand", f"{folder}/demand"), ("delay", f"{folder}/delay"), ("coach", f"{folder}/coach")],
            "model string, path string",
        )

    def use_saved(self, spark: SparkSession, folder: str) -> None:
        """Load models saved by :meth:`save` into this set instead of fitting."""
        folder = folder.rstrip("/")
        demand = DemandModel.load(f"{folder}/demand")
        with _LOCK:
            _CACHE[("encoder", self.key)] = demand.encoder
            _CACHE[("demand", self.key)] = demand
            _CACHE[("delay", self.key)] = DelayModel.load(f"{folder}/delay")
            _CACHE[("coach", self.key)] = CoachModel.load(spark, f"{folder}/coach")


def forget(key: str | None = None) -> None:
    """Drop cached models (all, or those of one dataset key)."""
    with _LOCK:
        for k in list(_CACHE):
            if key is None or k[1] == key:
                del _CACHE[k]


def training_summary(models: ModelSet, spark: SparkSession) -> DataFrame:
    """A small table describing the fitted models."""
    coach = models.coach
    return spark.createDataFrame(
        [("demand", "random_forest", len(models.encoder.routes)),
         ("delay", "gradient_boosted_trees", len(models.encoder.routes)),
         ("coach", "least_squares", len(coach.routes))],
        "model string, kind string, known_routes int",
    ).withColumn("fitted", F.lit(True))
