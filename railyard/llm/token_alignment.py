"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

Two tokenizers cut the same bytes differently.  A pair of tokens is linked
where their byte ranges overlap.  How many documents hold a linked pair tells
which tokens of the second vocabulary stand for a token of the first.

Tasks collect the linked pairs of a block of documents as an inverted index:
for each pair, a compressed bitmap of the documents that hold it, and further
bitmaps (planes) for the binary digits of how often a document repeats it.
Population counts of the bitmaps add up to the corpus-wide counts; the same
bitmaps then carry the counts back to the documents, so no text is read twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.staging import staged, table
from railyard.llm.token_counts import slices

#: Documents of a block, a power of two; a full bitmap has a bit for each.
BLOCK = 1 << 15
#: Linked pairs that close a block early, and pairs that wait uncompressed.
BLOCK_PAIRS, WAITING = 2 << 20, 1 << 19
#: Distinct stretches of text that a task remembers, their characters, and bytes of text that are cut and encoded together.
REMEMBERED, CHARACTERS, TOGETHER = 400_000, 4 << 20, 1 << 20
#: Neither tokenizer has a token that begins in ink and goes on past a space or line end.  A last
#: single space stays with the ink before it, because the model puts no space before an empty text.
STRETCHES = re.compile(r"(?<=\S)(?=\n| [\s\S])")
B_BITS = 16

BLOCKS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pair long, plane int, docs binary")


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class Stretch(NamedTuple):
    """Tokens and links of a stretch of text."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each list begins and ends."""
    return np.fromiter(chain.from_iterable(ids), np.int64), np.cumsum([0, *map(len, ids)])


class Aligner:
    """Aligns texts under a byte-level tokenizers file and a SentencePiece model.

    Texts are cut into stretches that both tokenizers encode alike on their
    own, and each distinct stretch is aligned once.
    """

    def __init__(self, file_a: str, file_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(file_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=file_b)
        known = byte_level_bytes()
        vocabulary = {i: token for token, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(known.get(c, 0) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.size_a, self.size_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        self.known: dict[str, Stretch | None] = {}
        self.characters = 0

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for stretches that begin with a space or line end."""
        a = [code.ids for code in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        # The model puts a space before all it encodes: take it for the space that is there, or take it off.
        b = self.b.encode([p[p[0] == " ":] for p in parts], num_threads=1)
        return a, [ids if p[0] == " " else ids[1:] for p, ids in zip(parts, b)]

    def spells(self, a: list[list[int]], b: list[list[int]], parts: list[str]) -> bool:
        """Whether the ids of both tokenizers spell the very bytes of the stretches."""
        return (b"".join(map(self.bytes_a.__getitem__, chain.from_iterable(a)))
                == b"".join(map(self.bytes_b.__getitem__, chain.from_iterable(b))) == "".join(parts).encode())

    def learn(self, parts: list[str]) -> None:
        """Align new stretches; one that a tokenizer changes is remembered as nothing."""
        a, b = self.encode(parts)
        if not self.spells(a, b, parts):
            self.known.update(dict.fromkeys(parts))
            kept = [i for i, p in enumerate(parts) if self.spells(a[i:i + 1], b[i:i + 1], [p])]
            parts, a, b = ([x[i] for i in kept] for x in (parts, a, b))
        if not parts:
            return
        (a, cuts_a), (b, cuts_b) = flat(a), flat(b)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        stretch_ends = ends_a[cuts_a[1:] - 1]
        # Between two neighbouring token ends of either kind lies one token of each: a link.
        ends = np.sort(np.append(ends_a, ends_b), kind="stable")
        again = np.append(False, ends[1:] == ends[:-1])
        ends, shared = ends[~again], ends[again]
        pairs = (a[np.searchsorted(ends_a, ends)] << B_BITS | b[np.searchsorted(ends_b, ends)]).astype("<u4")
        cuts, groups = (np.append(0, np.searchsorted(x, stretch_ends, side="right")) for x in (ends, shared))
        # Ids in print: those of a group under the first tokenizer, then those under the second.
        last_a, last_b = np.isin(ends_a, shared), np.isin(ends_b, shared)
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.searchsorted(shared, np.append(ends_a, ends_b))))
        signs = np.append(np.where(last_a, "|", ","), np.where(last_b, ";", ","))[order]
        shown = [f"{i}{sign}" for i, sign in zip(np.append(a, b)[order].tolist(), signs.tolist())]
        n_a, n_b = np.diff(cuts_a).tolist(), np.diff(cuts_b).tolist()
        pairs, n_groups = pairs.tobytes(), np.diff(groups).tolist()
        firsts, cuts = (cuts_a + cuts_b).tolist(), (cuts * 4).tolist()
        self.known.update(
            (part, Stretch(n_a[k], n_b[k], n_groups[k], "".join(shown[firsts[k]:firsts[k + 1]]), pairs[cuts[k]:cuts[k + 1]]))
            for k, part in enumerate(parts))

    def forget(self) -> None:
        """Free the memory of all stretches."""
        self.known.clear()
        self.characters = 0

    def documents(self, texts: list[str | None]) -> Iterator[list[Stretch]]:
        """All stretches of each text behind a space; none for an empty text or one that a tokenizer changes."""
        cut = [STRETCHES.split(" " + text) if text else [] for text in texts]
        distinct = set(chain.from_iterable(cut))
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED or self.characters + sum(map(len, new)) > CHARACTERS:
            self.forget()
            new = list(distinct)
        self.characters += sum(map(len, new))
        if new:
            self.learn(new)
        for parts in cut:
            found = [self.known[p] for p in parts]
            yield [] if None in found else found


@lru_cache(maxsize=1)
def aligner_of(file_a: str, file_b: str) -> Aligner:
    """One aligner per worker process; loading the files anew for each task would leave the old ones in memory."""
    return Aligner(file_a, file_b)


class PairIndex:
    """Documents of a block by linked pair."""

    def __init__(self):
        self.waiting: list[np.ndarray] = []
        self.merged: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = self.n_merged = 0

    def add(self, place: int, pairs: bytes) -> None:
        """Add the links of the document at ``place``."""
        self.waiting.append(np.frombuffer(pairs, "<u4").astype(np.uint64) << np.uint64(16) | np.uint64(place))
        self.n_waiting += len(pairs) // 4
        if self.n_waiting >= WAITING:
            self.merge()

    def merge(self) -> None:
        """Turn waiting links into distinct pairs of a pair and a document, with their number."""
        if self.waiting:
            self.merged.append(np.unique(np.concatenate(self.waiting), return_counts=True))
            self.n_merged += len(self.merged[-1][0])
            self.waiting, self.n_waiting = [], 0

    def postings(self) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
        """Pairs and compressed bitmaps of each plane.

        Plane 0 marks the documents that hold a pair; plane k those whose
        number of further links has the binary digit k - 1.
        """
        self.merge()
        if not self.merged:
            return
        keys, counts = (np.concatenate(x) for x in zip(*self.merged))
        order = np.argsort(keys, kind="stable")
        keys, more = keys[order], counts[order] - 1
        yield 0, *compressed(keys)
        for k in range(int(more.max()).bit_length()):
            yield k + 1, *compressed(keys[more >> k & 1 == 1])


def compressed(keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct pairs of sorted keys with their documents: 16-bit places, or a full bitmap where that is shorter."""
    places = (keys & np.uint64(0xFFFF)).astype("<u2")
    pairs, starts = np.unique(keys >> np.uint64(16), return_index=True)
    ends = np.append(starts[1:], len(keys))
    full = np.flatnonzero((ends - starts) * 2 >= BLOCK // 8)
    if not len(full):
        offsets = np.append(starts, len(keys)).astype(np.int64) * 2
        return pairs, pa.Array.from_buffers(pa.large_binary(), len(pairs), [None, pa.py_buffer(offsets), pa.py_buffer(places)])
    docs = [places[s:e].tobytes() for s, e in zip(starts, ends)]
    for i in full:
        bits = np.zeros(BLOCK, bool)
        bits[places[starts[i]:ends[i]]] = True
        docs[i] = np.packbits(bits).tobytes()
    return pairs, pa.array(docs, pa.large_binary())


def places_of(docs: bytes) -> np.ndarray:
    """Places of the documents in a compressed bitmap."""
    if len(docs) == BLOCK // 8:
        return np.flatnonzero(np.unpackbits(np.frombuffer(docs, np.uint8)))
    return np.frombuffer(docs, "<u2")


def aligned_blocks(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align all texts and index their linked pairs by block, as a written table.

    Rows with a ``place`` describe a document; rows with a ``pair`` hold the
    bitmap of one plane of that pair.
    """
    names = [f.split()[0] for f in BLOCKS.split(", ")]
    types = {"place": pa.int32(), "plane": pa.int32(), "groups_sha256": pa.string(), "docs": pa.binary()}

    def rows(columns: dict, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c]).cast(types.get(c, pa.int64())) if c in columns else pa.nulls(n, types.get(c, pa.int64()))
             for c in names], names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(file_a, file_b)
        block = TaskContext.get().partitionId() << 32
        index, found = PairIndex(), []

        def close() -> Iterator[pa.RecordBatch]:
            columns = dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(list, zip(*found))))
            yield rows(columns | {"block": np.full(len(found), block), "place": np.arange(len(found))}, len(found))
            for plane, pairs, docs in index.postings():
                for at in range(0, len(pairs), 50_000):
                    part = slice(at, at + 50_000)
                    n = len(pairs[part])
                    yield rows({"block": np.full(n, block), "pair": pairs[part].astype(np.int64), "plane": np.full(n, plane),
                                "docs": docs[part]}, n)

        for batch in chain.from_iterable(slices(whole, 1, TOGETHER) for whole in batches):
            for doc_id, parts in zip(batch.column(0).to_pylist(), aligner.documents(batch.column(1).to_pylist())):
                links = b"".join([p.pairs for p in parts])
                groups = "".join([p.groups for p in parts])[:-1]
                groups = hashlib.sha256(groups.encode()).hexdigest() if parts else ""
                index.add(len(found), links)
                found.append((doc_id, sum([p.n_a for p in parts]), sum([p.n_b for p in parts]),
                              sum([p.n_groups for p in parts]), len(links) // 4, groups))
                if len(found) == BLOCK or index.n_merged >= BLOCK_PAIRS:
                    yield from close()
                    block, index, found = block + 1, PairIndex(), []
        aligner.forget()
        if found:
            yield from close()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return staged(texts.mapInArrow(blocks, BLOCKS), "aligned")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Documents and links of each linked pair over the whole corpus, and whether no pair of its first token is in more documents."""
    n = F.when(F.octet_length("docs") == BLOCK // 8, F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    counts = blocks.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, n)).alias("documents"),
        F.sum(n * F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))).alias("links"))
    a = F.shiftright("pair", B_BITS)
    return counts.select("pair", a.alias("a_id"), F.col("pair").bitwiseAND((1 << B_BITS) - 1).alias("b_id"), "documents", "links") \
        .withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")))


def document_scores(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document, its links that are the best of their first token, and the sum of all links' document counts."""

    def scores(postings: pa.Table) -> pa.Table:
        places = [places_of(d) for d in postings["docs"].to_pylist()]
        sizes = np.fromiter(map(len, places), np.int64, len(places))
        plane = postings["plane"].to_numpy()
        times = np.where(plane == 0, 1, 1 << np.maximum(plane.astype(np.int64) - 1, 0))
        at = np.concatenate(places).astype(np.int64)
        n_best, total = np.zeros((2, BLOCK), np.int64)
        np.add.at(n_best, at, np.repeat(times * postings["best"].to_numpy(), sizes))
        np.add.at(total, at, np.repeat(times * postings["documents"].to_numpy(), sizes))
        held = np.unique(at)
        return pa.table({"block": np.full(len(held), postings["block"][0].as_py()), "place": held.astype(np.int32),
                         "n_best": n_best[held], "count_sum": total[held]})

    postings = blocks.where("pair IS NOT NULL").select("block", "pair", "plane", "docs")
    scored = postings.join(counts.select("pair", "documents", "best"), "pair").drop("pair")
    return scored.groupBy("block").applyInArrow(scores, "block long, place int, n_best long, count_sum long")


def align_tokens(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text under two tokenizers and score the links by the whole corpus.

    ``file_a`` is a byte-level tokenizers JSON file, which reads each text
    behind a space, and ``file_b`` a SentencePiece model with byte fallback,
    which adds that space itself.  Both lie at the same path on every machine.

    One row per input row: tokens (``n_a``, ``n_b``), groups between shared
    token ends with a digest of their ids, links, links whose pair is in as
    many documents as any of the same first token (``n_best``) and the sum of
    the links' document counts.  Null and empty texts, and texts that a
    tokenizer changes, have no tokens: zeros and an empty digest.  Repeated
    rows count as documents of their own; null ids stay null and other columns
    are ignored.
    """
    blocks = aligned_blocks(docs, file_a, file_b, id_col, text_col)
    described = blocks.where("place IS NOT NULL").drop("pair", "plane", "docs")
    scores = document_scores(blocks, staged(pair_counts(blocks), "pairs"))
    return described.join(scores, ["block", "place"], "left").select(
        F.col("doc_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligned tokens of every document under a byte-level and a SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
