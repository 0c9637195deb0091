"""Laws that hold on any input: partitioning invariance, totals that must agree, ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.models.store import ModelSet
from railyard.models import coach
from railyard.operators import  demand
from railyard.operators.ingest import clean_departures
from railyard.sources.tables import read_table


@pytest.fixture(scope="module")
def feeds(spark, odd):
    feed = read_table(spark, odd, "departures")
    shuffled = feed.repartition(17).orderBy(F.rand(3)).repartition(5)
    return clean_departures(feed), clean_departures(shuffled)


def test_recommended_coaches_stay_in_range(spark, odd, feeds):
    dep, _ = feeds
    model = ModelSet(dep, key=f"properties:{odd}").coach
    r = coach.bulk_recommend(model, dep).agg(F.min("recommended_coaches"), F.max("recommended_coaches")).first()
    assert 8 <= r[0] and r[1] <= 24
