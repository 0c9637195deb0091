"""Corpus operators on input that is hard for their indexes: long sets, mixed sizes, repeated ids, many matches."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from railyard.llm.near_copies import LEAST_COUNTS, may_link, near_copies, short_counts
from railyard.llm.nearest_vectors import nearest_vectors
from railyard.llm.secrets import overlaps
from railyard.llm.subword_pieces import document_pieces


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    shared = len(np.intersect1d(a, b))
    return 100 * shared / (len(a) + len(b) - shared)


def test_short_counts_keep_similar_sets_and_rule_out_long_unlike_ones():
    chance = np.random.default_rng(3)

    def drawn(n: int) -> np.ndarray:
        return np.unique(chance.integers(1, 1 << 63, n).astype(np.uint64))

    base = drawn(9300)
    # Around 9216 shingles, similar sets have different numbers of cells.
    near = [base, base[:9210], np.unique(np.concatenate([base[900:], drawn(40)])), base[:8000]]
    sets = [*near, *(drawn(n) for n in (9300, 9100, 3000, 20000, 40, 1))]
    counts = [short_counts(s, 80) for s in sets]
    assert len({len(c) for c in counts}) > 3 and min(map(len, counts)) == LEAST_COUNTS
    possible = may_link(np.array([len(s) for s in sets]), counts, 80)
    linked = [any(similarity(a, b) >= 80 for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    assert linked == [True] * 4 + [False] * 6
    assert possible[:4].all() and not possible[4:8].any()


def test_long_near_copies_of_different_length_are_grouped(spark):
    words = [f"w{i}" for i in range(9000)]
    texts = [" ".join(words), " ".join(words[:8100]), " ".join(words[:4000]), " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies(docs, words=5, percent=80).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3}


def test_groups_larger_than_a_block_are_linked(spark, monkeypatch):
    monkeypatch.setattr("railyard.llm.near_copies.BLOCK", 4)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(15)] + ["some other words that nobody else has"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies(docs, words=5, percent=80).collect()}
    assert found == {**dict.fromkeys(range(15), 0), 15: 15}


def test_the_most_common_vector_size_takes_part_and_repeated_ids_count_once(spark):
    vectors = np.random.default_rng(8).normal(size=(60, 2))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += rows[:7] + [(100 + i, [1.0, 2.0, float(i)]) for i in range(20)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    own = found.orderBy("query_id", "rank").toPandas().groupby("query_id")["vec_id"].apply(list).to_dict()
    expected = {}
    for query in (0, 20, 40):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        expected[query] = np.lexsort([np.arange(60), -score])[:5].tolist()
    assert own == expected


def test_overlaps_equal_a_plain_search():
    chance = np.random.default_rng(1)
    spans = [("x", int(a), int(a + n)) for a, n in zip(chance.integers(0, 300, 25), chance.integers(1, 30, 25))]
    taken = overlaps(spans)
    for start in range(330):
        for end in (start + 1, start + 9):
            assert taken(start, end) == any(end > a and start < b for _, a, b in spans)
    assert not overlaps([])(0, 5)


def test_decoded_documents_equal_the_texts(spark, scratch):
    texts = ["plain words here", "  two  blanks ", "caf\u00e9 \u4e16\u754c \U0001f600\n\ttab", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = os.path.join(scratch, "decoded")
    docs.write.parquet(f"{root}/documents.parquet")
    found = {r["doc_id"]: r["decoded_sha256"] for r in document_pieces(spark, root).collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
