"""Connected components of links, and whole groups of rows for Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.staging import staged


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal first column together, from batches sorted by that column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(starts, starts[1:]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(starts[-1]))
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (columns ``a``, ``b``), as ``id`` and ``component``.

    Large-star and small-star steps in turn hang every id on ever smaller
    neighbours, until all of a component hang on its smallest id.  Each turn
    ends in a written table.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        side = F.col("b") > F.col("a") if large else F.col("b") < F.col("a")
        moved = both.where(side).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            moved = moved.union(least.select("a", "least"))
        return moved.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = staged(links.select("a", "b").where("a != b").distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = staged(star(star(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
