"""Token counts of documents under a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.staging import table
from railyard.llm.word_codes import sums, word_codes

#: Texts that reach the tokenizer together, in bytes; a longer text comes alone.
SLICE_BYTES = 16 << 20


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes together."""
    size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count bytes and tokens of every text.

    ``tokenizer_file`` is a tokenizers JSON file whose tokens never span white
    space; it must lie at the same path on every machine.  Returns the id,
    ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row: repeated rows
    are counted each, a null text counts as empty, a null id stays null, and
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_codes(tokenizer_file)
        for whole in batches:
            for batch in slices(whole, 1):
                index, lengths, ids = encoder.pieces(batch.column(1))
                size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                n_bytes = pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), n_bytes, pa.array(sums(size[index], lengths))], ["id", "n_bytes", "n_tokens"])
        encoder.forget()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(table(spark, root, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
