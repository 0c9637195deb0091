"""Secrets in texts: fixed patterns, plus character Markov models for other random strings.

Two first-order Markov models over characters, one of random strings and one
of ordinary identifiers, are trained from labelled samples.  A long token is a
secret when the log-likelihood ratio of the two is high enough.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.staging import table

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]
#: The same matches as the last pattern: its runs are maximal, so short ones can be skipped outright.
LONG_HEX = re.compile(r"[0-9a-f]{16,}")

TOKEN = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_=-]{20,}(?![^\W_])")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1  # the last code stands for every other character
CODES = np.full(256, SIZE - 1, np.int64)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(SIZE - 1)
#: Nats by which a token must look more like a random string; ordinary words are below zero.
EVIDENCE = 40.0
SPAN = "struct<kind:string,start:int,end:int>"


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratio of each character transition: random string against identifier."""

    ratio: np.ndarray

    def score(self, token: str) -> float:
        """Evidence in nats that ``token`` is a random string; zero for fewer than two characters."""
        codes = CODES[np.frombuffer(token.encode("latin-1", "replace"), np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def train_markov_models(samples: DataFrame, text_col: str = "text", secret_col: str = "is_secret",
                        uniform: float = 0.5) -> MarkovModels:
    """Train both models from every labelled sample.

    A sample is a string of one or more tokens; transitions between two token
    characters count.  A random string may use characters that no sample has,
    so ``uniform`` is the weight of a uniform model mixed into that of random
    strings.  Null texts and null labels are ignored; without samples of a
    label its model is uniform.  Only the two transition tables, of fixed
    size, reach the driver.
    """

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            for text, secret in zip(batch.column(0), batch.column(1).to_pylist()):
                codes = CODES[np.frombuffer(text.as_buffer(), np.uint8)]
                counts[int(secret)] += np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)
        label, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(counts[label, pair])],
                                         ["label", "pair", "n"])

    rows = samples.select(F.col(text_col).alias("text"), F.col(secret_col).alias("secret")).dropna()
    found = (rows.where(F.length("text") > 0).mapInArrow(transitions, "label long, pair long, n long")
             .groupBy("label", "pair").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros((2, SIZE, SIZE))
    for label, pair, n in found:
        counts[label, pair // SIZE, pair % SIZE] = n
    counts[:, -1, :] = counts[:, :, -1] = 0
    # Where few samples have a character, what follows it is taken to be as common as it is overall.
    overall = counts.sum(axis=1) + 0.5
    overall /= overall.sum(axis=1, keepdims=True)
    chance = (counts + 5 * overall[:, None, :]) / (counts.sum(axis=2, keepdims=True) + 5)
    random = (1 - uniform) * chance[1] + uniform / (SIZE - 1)
    return MarkovModels(np.log(random / chance[0]).astype(np.float32))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches as (kind, start, end), by kind, leftmost and non-overlapping within a kind."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        matches = (LONG_HEX if kind == "hex" else pattern).finditer(text)
        found += [(kind, *m.span()) for m in matches if m.end(group) - m.start(group) >= least]
    return found


def overlaps(spans: list[tuple]) -> Callable[[int, int], bool]:
    """A test of whether a stretch of text overlaps one of ``spans`` (kind, start, end)."""
    spans = sorted(spans, key=lambda s: s[1])
    starts, reach = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return test


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for the models from documents: what the patterns match is secret, the rest of the text is not."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = [], []
            for text in batch.column(0).to_pylist():
                spans = sorted({(start, end) for _, start, end in pattern_spans(text)})
                at, rest = 0, []
                for start, end in spans:
                    rest.append(text[at:start])
                    at = max(at, end)
                texts += ["\n".join([*rest, text[at:]])] + [text[a:b].split("=")[-1].strip("\"' ") for a, b in spans]
                labels += [False] + [True] * len(spans)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(labels, pa.bool_())],
                                             ["text", "is_secret"])

    return docs.select(F.col(text_col).alias("text")).dropna().mapInArrow(split, "text string, is_secret boolean")


def find_secrets(docs: DataFrame, models: MarkovModels, id_col: str = "doc_id", text_col: str = "text",
                 least_evidence: float = EVIDENCE) -> DataFrame:
    """Find secrets in whole texts.

    Returns the id and ``spans``, an array of kind, start and end (code points,
    end exclusive) by start and kind.  Pattern matches always stay; the models
    add tokens of 20 or more characters that overlap none of them and whose
    evidence reaches ``least_evidence`` nats.  Null and empty texts have no
    spans; repeated rows are scanned each; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = pattern_spans(text or "")
                taken = overlaps(spans)
                for m in TOKEN.finditer(text or ""):
                    if not taken(*m.span()) and models.score(m[0]) >= least_evidence:
                        spans.append(("random", *m.span()))
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id long, spans array<{SPAN}>").withColumnRenamed("id", id_col)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: pattern matches per kind, their digest, and all spans."""
    docs = table(spark, root, "documents")
    found = find_secrets(docs, train_markov_models(labelled_samples(docs)))
    matched = F.filter("spans", lambda s: s.kind != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(matched), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        count("random"))


def redact_secrets(docs: DataFrame, models: MarkovModels, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """Replace every secret of a text by ``mark``; all columns and rows stay, null texts stay null."""

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        spans = [(a, b) for _, a, b in pattern_spans(text)]
        spans += [m.span() for m in TOKEN.finditer(text) if models.score(m[0]) >= EVIDENCE]
        out, at = [], 0
        for start, end in sorted(spans):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    return docs.withColumn(text_col, F.udf(clean, "string", useArrow=True)(text_col))
