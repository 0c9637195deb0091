"""Text quality scores: logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-Proximal): each weight is the
closed-form optimum of all gradients so far, with its own learning rate, and
stays exactly zero under the L1 bound.  Scores are sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.staging import table
from railyard.llm.token_counts import slices

BITS = 18
SCALE = 32.0


@lru_cache(maxsize=1 << 18)
def code(word: str) -> int:
    """A stable 32-bit code of a word."""
    return crc32(word.encode("utf-8", "surrogatepass"))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and how many each text has.

    A text gives each word, each pair of neighbours, and both again for word
    shapes (runs of capitals, small letters, other letters and digits as one
    sign each), which also describe words never seen before.
    """
    lists = pc.split_pattern(pc.replace_substring_regex(texts.fill_null(""), r"\s+", " "), " ")
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    shapes = coded.dictionary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{Lo}+", "o"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    first = np.zeros(len(coded), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    columns = []
    for kind, values in enumerate((coded.dictionary, shapes)):
        each = np.fromiter(map(code, values.to_pylist()), np.uint64, len(values))[coded.indices.to_numpy()]
        before = np.where(first, 0, np.roll(each, 1))
        for order, mixed in enumerate((each, each + before * np.uint64(0x9E3779B97F4A7C15))):
            mixed = (mixed + np.uint64(2 * kind + order + 1)) * np.uint64(0xD6E8FEB86659FD93)
            columns.append(mixed >> np.uint64(64 - BITS))
    return np.stack(columns, axis=1).astype(np.int32).ravel(), lengths * len(columns)


def train_classifier(samples: DataFrame, text_col: str = "text", label_col: str = "label", key_col: str = "doc_id",
                     most_rows: int = 16_384, shards: int = 8, epochs: int = 3, alpha: float = 0.1, beta: float = 1.0,
                     l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Fit weights on labelled texts; the last weight is the bias.

    At most about ``most_rows`` rows are used, taken by a hash of ``key_col``,
    so the choice does not depend on order or partitions.  They are dealt to
    ``shards`` tasks, which train side by side; the result is the mean of their
    weights.  Rows with null labels are ignored, null texts count as empty.
    Without any rows all weights are zero.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 2, 4 << 20):
                numbers, lengths = ngrams(batch.column(2))
                rows, counts = [], []
                for part in np.split(numbers, np.cumsum(lengths)[:-1]):
                    number, count = np.unique(part, return_counts=True)
                    rows.append(number)
                    counts.append((SCALE / max(1, len(part)) * count).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.float32()))], ["shard", "label", "number", "amount"])

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        size = (1 << BITS) + 1
        z, n = np.zeros(size), np.zeros(size)

        def weights(at) -> np.ndarray:
            return np.where(np.abs(z[at]) <= l1, 0.0,
                            -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

        order = np.random.default_rng(7)
        examples = [(np.append(i, size - 1), np.append(x, 1.0), y)
                    for i, x, y in zip(rows["number"], rows["amount"], rows["label"])]
        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                at, x, y = examples[k]
                w = weights(at)
                gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
                sigma = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
                z[at] += gradient - sigma * w
                n[at] += gradient ** 2
        return pd.DataFrame({"weights": [weights(slice(None)).astype(np.float32)]})

    rows = samples.select(F.xxhash64(F.col(key_col)).alias("h"), F.col(label_col).cast("int").alias("label"),
                          F.col(text_col).alias("text")).where(F.col("label").isNotNull())
    share = most_rows / max(most_rows, rows.select("label").count())
    chosen = rows.where(F.pmod("h", F.lit(1 << 20)) < int(share * (1 << 20)))
    dealt = chosen.select(F.pmod(F.shiftright("h", 20), F.lit(shards)).cast("int").alias("shard"), "label", "text")
    fitted = (dealt.mapInArrow(features, "shard int, label int, number array<int>, amount array<float>")
              .groupBy("shard").applyInPandas(follow, "weights array<float>").toPandas()["weights"])
    return np.mean(np.stack(fitted), axis=0) if len(fitted) else np.zeros((1 << BITS) + 1, np.float32)


def score_texts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of label 1 for every whole text.

    Returns the id and ``score``, one row per input row; a null or empty text
    scores as an empty one, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                numbers, lengths = ngrams(batch.column(1))
                total = np.concatenate([[0.0], np.cumsum(w[numbers], dtype=np.float64)])
                ends = np.cumsum(lengths)
                dot = SCALE * (total[ends] - total[ends - lengths]) / np.maximum(1, lengths) + w[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(dot, -35, 35))))],
                                                 ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str) -> Column:
    """A fixed fifth of all ids, kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = train_classifier(docs.where(~held_out("doc_id")).join(labels, "doc_id"))
    scored = score_texts(docs, weights)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
