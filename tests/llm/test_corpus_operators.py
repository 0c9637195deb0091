"""Corpus operators against brute force, on small rows with nulls, repeats, ties and clashing column names."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railyard.llm import main_text, packing, quality_classifier, quality_rules, secrets, subword_pieces, token_counts
from railyard.llm.near_copies import near_copies
from railyard.llm.nearest_vectors import nearest_vectors
from railyard.llm.repeated_passages import remove_repeated, repeated_passages
from railyard.llm.suffix_arrays import common_prefixes, suffix_array

DOCS = "doc_id long, text string, source string, n long, id string"
#: Invented words.
WORDS = "tarn velm osk prindle quam ubber, lorrin. dask feen gorv harle itsum jop Kelt".split()


def prose(seed: int, n: int) -> str:
    chance = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{k}" for i, k in zip(chance.integers(len(WORDS), size=n), chance.integers(50, size=n)))


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    return " ".join([*words[:at], "changed", *words[at + 1:]])


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, t, ["a", None][i % 2], i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(1, 400)
    return [long, long, edited(long, 7), edited(long, 100), prose(2, 300), None, "", " \t\n ", "one", "One", "one two",
            prose(3, 60) + " " + long[:900], "ab" * 400, "é漢😀 " * 80, prose(4, 5000), prose(5, 12)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_tokenizer(docs, empty, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_file())
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, word_file()).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, word_file()).count() == 0


def test_secrets_by_pattern_and_by_model(spark, empty):
    # Made-up credentials, for this test only.
    random = "qZ7xK2vR9tB4nW8mJ3cY6pL1"
    texts = [f"PassWord = 'abc123def456ghi' and {random}", "token: short", "AKIA" + "B2" * 8, "0123456789abcdef0", None,
             "ordinaryidentifiername and anotherlongidentifier", ""]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    plain = [(w, False) for w in ("ordinary identifier name another long identifier names handler counter " * 40).split()]
    samples = spark.createDataFrame(plain + [("8fK2x9QzLm4", True), (None, True), ("x", None)], "text string, is_secret boolean")
    models = secrets.train_markov_models(samples)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs, models).collect()}
    assert got == {0: [("assign", 0, 27), ("random", 33, 57)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 17)], 4: [],
                   5: [], 6: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, models).collect()}
    assert clean[0] == "[secret]' and [secret]" and clean[4] is None and clean[5] == texts[5]
    assert secrets.find_secrets(empty, models).count() == 0


def test_suffix_array_and_common_prefixes():
    text = np.random.default_rng(0).integers(97, 99, 600).astype(np.uint8)
    text[300:450] = text[100:250]
    raw, order = text.tobytes(), suffix_array(text)
    assert order.tolist() == sorted(range(600), key=lambda i: raw[i:])
    want = [0] + [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]
    assert common_prefixes(text, order, 50).tolist() == [min(50, n) for n in want]


@pytest.mark.parametrize("places", [2_048, 2])
def test_repeated_passages_equal_brute_force(spark, docs, empty, texts, places, monkeypatch):
    monkeypatch.setattr("railyard.llm.repeated_passages.SHARD_PLACES", places)
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    want = {k: found for k, b in enumerate(raw) if (found := {i for i in range(len(b) - 199) if count[b[i:i + 200]] > 1})}
    got = {r.doc_id: {i for p in r.passages for i in range(p["first"], p["last"] + 1)}
           for r in repeated_passages(docs).collect()}
    assert got == want
    left = {r.doc_id: r.text for r in remove_repeated(docs).collect()}
    assert left[0] == left[1] == "" and left[5] is None and left[4] == texts[4]
    assert remove_repeated(empty).columns == empty.columns and remove_repeated(empty).count() == 0


def test_a_long_run_of_one_character_is_one_repeated_passage(spark):
    run = 12_000_000
    docs = spark.createDataFrame([(1, 0), (2, run)], "doc_id long, n int").select(
        "doc_id", F.concat(F.lit(prose(1, 60)), F.expr("repeat('-', n)"), F.lit("end")).alias("text"))
    start = len(prose(1, 60))
    got = {r.doc_id: {(p["first"], p["last"]) for p in r.passages} for r in repeated_passages(docs).collect()}
    held = np.zeros(start + run, bool)
    for first, last in got[2]:
        held[first:last + 1] = True
    assert held[start:start + run - 199].all() and not held[start + run - 199:].any() and len(got[2]) < 20_000


def test_near_copies_equal_brute_force(spark, empty):
    base = prose(9, 150)
    family = [base] + [edited(edited(base, k), 149 - k) for k in range(3, 60)]
    texts = family + [base.upper(), None, "", "a b", "A  b", prose(10, 30)]
    docs = spark.createDataFrame(rows_of(texts), DOCS)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    reach = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    reach[i] = min(reach[i], reach[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {i: (len(s), reach[i]) for i, s in enumerate(sets)}
    assert near_copies(empty).count() == 0


def test_main_text_leaves_furniture_out(spark):
    page = ("<html><head><title>T</title></head><body><div class='top-menu'><a href=x>Home</a></div><div class=post>"
            "<h1>Title &amp; more</h1><p>First, with a <a href=q>link</a>,\n and  text.<p>Second &lt;one&gt;, too.</div>"
            "<div class='comments'><p>Nice, really, nice, great, post, indeed</div><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", "t"), (4, "<p>open <b", "t")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "Title & more\nFirst, with a link, and text.\nSecond <one>, too.", 2: "", 3: "", 4: "open"}


@pytest.mark.parametrize("opening", ["div class='content has-sidebar'", "article class='post comments-open'",
                                     "main class='no-sidebar'", "div id=page-header-wrapper"])
def test_main_text_keeps_an_article_whose_names_hint_at_furniture(opening):
    page = (f"<body><div class=ad>Buy, buy, buy now</div><{opening}><h1>Title</h1><p>First, and long.</p><h2 id='notice'>Notice</h2>"
            "<p>Second, too.</p><section id='related-work'><p>Third.</p></section><div class='share-bar'>Share</div>"
            f"</{opening.split()[0]}><div class=comments><p>Nice, very, very, nice</p></div>")
    assert main_text.main_text(page) == "Title\nFirst, and long.\nNotice\nSecond, too.\nThird."


def test_main_text_keeps_all_sections_of_an_article():
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><section><p>Short.</p></section>"
            f"<section><h3>Long</h3><p>{'Much, much text. ' * 20}</p><p>More, and more, of it.</p></section><h3>List</h3><ul><li>One<li>Two</ul>"
            "<table><tr><td>Cell</td></tr></table><pre>code</pre><blockquote>Quote</blockquote><div>Last</div>"
            "<ul><li><a href=a>Other page</a><li><a href=b>Another page</a></ul></article><div>Imprint</div>")
    assert main_text.main_text(page).split("\n") == [
        "Title", "Short.", "Long", ("Much, much text. " * 20).strip(), "More, and more, of it.", "List", "One", "Two", "Cell", "code",
        "Quote", "Last"]


def test_nearest_vectors_recall_and_ties(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 16))
    vectors[1:40:3] = vectors[0]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    odd = [(9001, None, 0.0), (9002, [0.0] * 16, 0.0), (9003, [float("nan")] * 16, 0.0), (9004, [None] * 16, 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, k=10).orderBy("query_id", "rank").toPandas()
    hits = []
    for query, own in found.groupby("query_id"):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort([np.arange(3000), -score])[:10]
        hits.append(np.isin(best, own["vec_id"]).mean())
        if query == 0:
            assert own["vec_id"].tolist() == best.tolist()
    assert len(hits) == 30 and np.mean(hits) >= 0.9
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_subword_pieces_have_the_best_score_and_decode(texts):
    pieces = subword_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    given = [t for t in texts if t] + ["a  b ", "\x00\n"]
    encoded = subword_pieces.Encoder(pieces).encode(pa.array(given))
    assert [subword_pieces.decode(ids, pieces).decode() for ids in encoded] == given
    scores = {t.decode("utf-8", "ignore"): pieces.scores[i] for i, t in enumerate(pieces.texts)
              if t and i not in pieces.byte_ids}
    text = " " + given[0][:300]
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[a] + scores.get(text[a:end], -np.inf) for a in range(max(0, end - 20), end))
    assert pieces.scores[subword_pieces.Encoder(pieces).encode(pa.array([text[1:]]))[0]].sum() == best[-1]


def test_packing_is_gapless_and_tight(docs, empty):
    found = packing.pack_documents(docs, word_file(), size=256).toPandas()
    total = 0
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 256
        total += 1
    assert total <= -(-found["length"].sum() // 256) + 1
    assert set(found["doc_id"]) == set(range(16)) and not found.duplicated(["doc_id", "piece"]).any()
    assert packing.pack_documents(empty, word_file()).count() == 0


def test_quality_rules(spark, empty):
    notice = "All rights to these invented lines are reserved here"
    site = [f"{prose(100 + i, 20)}\n{notice}" for i in range(60)]
    copies = [prose(999, 40)] * 60
    texts = site + copies + [f"{notice}\n{notice} ", None, "too short", "say it again now and " * 8]
    docs = spark.createDataFrame([(i, t, "host", 0, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert all(got[i].kept for i in range(120))
    assert [(got[i].base_failed, got[i].kept) for i in range(120, 124)] == [(True, False)] * 4
    assert got[0].frequent_line_chars == len(notice) and got[123].n_repeat_words == 40
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_pages_of_mostly_shared_lines_are_rejected_and_near_copies_kept(spark):
    # Invented pages: templates with a quarter of own text, near copies of one article, and copies in other case.
    template = {k: "\n".join(prose(5000 + 10 * k + i, 15) for i in range(6)) for k in range(8)}
    pages = [(f"site{k}", f"{template[k]}\n{prose(9000 + 100 * k + i, 30)}") for k in template for i in range(80)]
    article = [prose(7000 + i, 12) for i in range(30)]
    near = [("news", "\n".join([*article[:i % 30], edited(article[i % 30], i // 30), *article[i % 30 + 1:]])) for i in range(120)]
    copies = [("wire", prose(8000, 40).upper() if i % 2 else prose(8000, 40)) for i in range(120)]
    docs = spark.createDataFrame([(i, t, h, 0, "") for i, (h, t) in enumerate(pages + near + copies)], DOCS)
    kept = Counter(r.source for r in quality_rules.apply_quality_rules(docs).where("kept").join(docs, "doc_id").collect())
    assert kept == {"news": 120, "wire": 120}


def test_classifier_on_held_out_rows(spark, empty):
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).replace(" ", "## "), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows + [(900, "x", None), (901, None, 1)], "doc_id long, text string, label int")
    weights = quality_classifier.train_classifier(labelled.where("doc_id % 5 != 0"), shards=2)
    scored = quality_classifier.score_texts(labelled, weights).where("doc_id % 5 = 0 and doc_id < 400").collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scored]) > 0.95
    assert not quality_classifier.train_classifier(labelled.limit(0)).any()
    assert quality_classifier.score_texts(empty, weights).count() == 0
