"""Frequent lines at every size of a host, and the corpus pipeline from end to end."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from railyard.llm.quality_rules import apply_quality_rules, clean_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "Every invented page of this site ends with this same line"


def page(seed: int, words: int = 40) -> str:
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(10_000, size=words))


def test_repeated_rows_are_judged_like_single_ones(spark):
    pages = [(i, f"{page(i)}\n{NOTICE}", "", "a", 0) for i in range(60)]
    docs = spark.createDataFrame(pages + pages[:3] * 4, DOCS)
    got = apply_quality_rules(docs, least_documents=50).collect()
    assert len(got) == 72 and all(r.kept and r.frequent_line_chars == len(NOTICE) for r in got)
    clean = {(r.doc_id, r.text, r.source) for r in clean_documents(docs).collect()}
    assert clean == {(i, page(i), "a") for i in range(60)}


def test_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    def removed(times: int) -> set[str]:
        # A fortieth of the pages ends in the notice, a third in a menu.
        ends = ["a rare line", NOTICE, *["menu"] * 13]
        pages = [(i, f"{page(i)}\n{ends[i % 40] if i % 40 < 15 else page(-i % 10**6 + 10**6, 5)}", "", "a", 0)
                 for i in range(400 * times)]
        rows = apply_quality_rules(spark.createDataFrame(pages, DOCS), least_documents=5, share=0.1).collect()
        return {pages[r.doc_id][1].split("\n")[1] for r in rows if r.frequent_line_chars}

    assert removed(1) == removed(5) == {"menu"}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_runs_all_stages(spark, scratch, empty):
    long = page(1, 400)
    # Made-up credentials and chat-free prose, for this test only.
    texts = [long, long, f"{page(2)} password = abcdef123456xyz7 {page(3)}", None, "", "short", page(4, 3000),
             page(5, 50) + " " + page(6, 60), page(7, 50) + " " + page(6, 60)]
    rows = [(i, t, "en", ["a", None][i % 2], len(t or "")) for i, t in enumerate(texts)] + [(None, page(8), "en", "a", 1)]
    spark.createDataFrame(rows[:0] if empty else rows, DOCS).write.parquet(os.path.join(scratch, "documents.parquet"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == (set() if empty else {0, 2, 6, 7, 8})
    assert all(r.offset + r.length <= 2048 for r in packed)
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == DOCS.replace(" long", "").replace(" string", "").split(", "), name
    if not empty:
        assert "abcdef123456xyz7" not in "".join(r.text for r in docs.collect())
