"""Packing of token sequences into as few fixed-size sequences as possible.

A grouping genetic algorithm works on islands of pieces.  An individual is a
set of bins.  Crossover injects well-filled bins of one parent into another,
drops the bins that now hold duplicates, and places the displaced pieces by
best fit.  Between epochs the fullest bins of every island's best individual
are settled, and the pieces of its other bins migrate to new islands.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.staging import staged, table
from railyard.llm.token_counts import slices
from railyard.llm.word_codes import word_codes

#: Pieces that one island packs.
ISLAND = 2_000


def best_fit(lengths: np.ndarray, pieces: list[int], size: int, bins: list[list[int]]) -> list[list[int]]:
    """Place ``pieces``, longest first, each in the fullest bin that has room; opens new bins as needed."""
    bins = [list(b) for b in bins]
    room = sorted((size - int(lengths[b].sum()), k) for k, b in enumerate(bins))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = size, len(bins)
            bins.append([])
        bins[k].append(piece)
        if left > lengths[piece]:
            insort(room, (left - int(lengths[piece]), k))
    return bins


def fitness(lengths: np.ndarray, bins: list[list[int]], size: int) -> float:
    """Mean squared fill; higher for fewer and fuller bins."""
    return float(np.mean([(lengths[b].sum() / size) ** 2 for b in bins]))


def evolve(lengths: np.ndarray, size: int, seed: int, population: int = 4, generations: int = 6) -> list[list[int]]:
    """Pack all pieces of an island; ``lengths`` are at most ``size``."""
    chance = np.random.default_rng(seed)
    everything = range(len(lengths))
    people = [best_fit(lengths, list(everything), size, [])]
    for _ in range(population - 1):
        start = chance.permutation(len(lengths))[:len(lengths) // 4]
        first = best_fit(lengths, start.tolist(), size, [])
        taken = set(start.tolist())
        people.append(best_fit(lengths, [p for p in everything if p not in taken], size, first))
    floor = -(-int(lengths.sum()) // size)
    for _ in range(generations):
        people.sort(key=lambda bins: -fitness(lengths, bins, size))
        if len(people[0]) <= floor:
            break
        one, other = people[0], people[1 + int(chance.integers(population - 1))]
        full = [b for b in other if lengths[b].sum() >= 0.98 * size]
        injected = [full[i] for i in chance.permutation(len(full))[:max(1, len(full) // 2)]]
        held = {p for b in injected for p in b}
        kept = [b for b in one if held.isdisjoint(b)]
        displaced = [p for b in one if not held.isdisjoint(b) for p in b if p not in held]
        people[-1] = best_fit(lengths, displaced, size, injected + kept)
    return max(people, key=lambda bins: (-len(bins), fitness(lengths, bins, size)))


def pack(pieces: DataFrame, size: int = 2048, epochs: int = 2, full: float = 0.995) -> DataFrame:
    """Assign pieces to sequences of at most ``size`` tokens.

    ``pieces`` has ``piece_id`` (unique long) and ``length`` from 1 to ``size``.
    Returns ``piece_id``, ``length``, ``sequence_id`` and ``offset``; pieces of one sequence follow
    each other without gaps.  Full-size pieces get a sequence of their own.
    """

    def island(last: bool, epoch: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("piece_id")
            lengths, ids = rows["length"].to_numpy(), rows["piece_id"].to_numpy()
            out = []
            for bin_pieces in evolve(lengths, size, epoch):
                own = lengths[bin_pieces]
                settled = last or own.sum() >= full * size
                out.append(pd.DataFrame({"piece_id": ids[bin_pieces], "length": own,
                                         "sequence_id": ids[bin_pieces].min() if settled else -1,
                                         "offset": np.cumsum(own) - own}))
            return pd.concat(out)
        return run

    shape = "piece_id long, length long, sequence_id long, offset long"
    alone = pieces.where(F.col("length") == size).select("piece_id", "length", F.col("piece_id").alias("sequence_id"),
                                                         F.lit(0).cast("long").alias("offset"))
    done, rest = [alone], pieces.where(F.col("length") < size).select("piece_id", "length")
    for epoch in range(epochs):
        islands = max(1, -(-rest.count() // ISLAND))
        dealt = rest.withColumn("island", F.pmod(F.xxhash64("piece_id", F.lit(epoch)), F.lit(islands)))
        packed = staged(dealt.groupBy("island").applyInPandas(island(epoch == epochs - 1, epoch), shape), "packed")
        done.append(packed.where("sequence_id >= 0"))
        rest = packed.where("sequence_id < 0").select("piece_id", "length")
    return reduce(DataFrame.union, done)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Cut the token ids of every text, closed by ``end_id``, into pieces of at most ``size``.

    Returns the id, ``piece`` from 0, ``start``, ``length`` and ``ids_crc32``, the
    checksum of the piece's ids as little-endian 32-bit numbers.  A null or
    empty text is one piece with only the closing id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_codes(tokenizer_file, direct=True)
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                index, lengths, ids = encoder.pieces(batch.column(1))
                rows, at = [], 0
                for key, n in zip(batch.column(0).to_pylist(), lengths):
                    tokens = b"".join([ids[i] for i in index[at:at + n].tolist()]) + end_id.to_bytes(4, "little")
                    at += n
                    for piece, start in enumerate(range(0, len(tokens) // 4, size)):
                        part = tokens[4 * start:4 * (start + size)]
                        rows.append((key, piece, start, len(part) // 4, crc32(part)))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["id", "piece", "start", "length", "ids_crc32"])
        encoder.forget()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 2048) -> DataFrame:
    """Pack whole documents: one row per piece with its sequence and its place there.

    Repeated rows are packed each; columns besides ``doc_id`` and ``text`` are ignored.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The number is fixed by writing it, so that a task run anew can't change it.
    pieces = staged(token_pieces(docs, file, size).withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces, size).drop("length"), "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, root, "documents"))
