"""SentencePiece encoding and decoding by the unigram model.

The pieces and log scores of a model file lie in a double-array trie.  Viterbi
search finds the segmentation with the highest total score.  Characters without
a piece fall back to one piece per byte, so decoding gives back every text.
No piece has a space mark after another character, so a text is cut before such
marks, and each distinct part of a batch is encoded once, all parts side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.staging import table
from railyard.llm.token_counts import slices

MARK = "▁"
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: How far below the lowest score a character without a piece lies.
UNKNOWN = 10.0


@dataclass(frozen=True)
class Pieces:
    """A double-array trie: from ``node`` a byte leads to ``base[node] + byte`` if ``check`` there is ``node``."""

    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    texts: list[bytes]
    unknown: float


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place a trie of ``words`` in two arrays; also the word that ends at each place, or -1."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, number in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 3 * len(children) + 1024
    base, check, found = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    free, todo = 1, [(0, 0)]
    while todo:
        node, place = todo.pop()
        found[place] = ends[node]
        steps = sorted(children[node])
        if not steps:
            continue
        free = first = used.index(0, free)
        tried = 0
        while first < steps[0] or any(used[first - steps[0] + s] for s in steps):
            first = used.index(0, first + 1)
            tried += 1
        if tried > 64:
            free = first  # nearly full up to here: later nodes start behind it
        at = first - steps[0]
        base[place] = at
        for step in steps:
            used[at + step] = 1
            check[at + step] = place
            todo.append((children[node][step], at + step))
    return base, check, found


def load_pieces(model_file: str) -> Pieces:
    """Read pieces and scores of a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    scores = np.array([model.get_score(i) for i in range(len(names))])
    byte_ids, words, texts = np.zeros(256, np.int32), {}, []
    for i, name in enumerate(names):
        if model.is_byte(i):
            byte_ids[int(BYTE.fullmatch(name)[1], 16)] = i
            texts.append(bytes([int(BYTE.fullmatch(name)[1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            words[name.encode()] = i
            texts.append(name.replace(MARK, " ").encode())
    normal = list(words.values())
    return Pieces(*double_array(words), scores, byte_ids, texts, float(scores[normal].min()) - UNKNOWN)


def segment(parts: list[bytes], pieces: Pieces) -> list[np.ndarray]:
    """Ids of the best segmentation of each part (UTF-8 bytes)."""
    size = np.array([len(p) for p in parts], np.int64)
    order = np.argsort(-size, kind="stable")
    starts = np.cumsum(size + 1) - size - 1
    data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    best = np.full(len(data), -np.inf)
    best[starts] = 0.0
    piece, origin = np.full(len(data), -1, np.int32), np.zeros(len(data), np.int64)
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    longest = size[order]
    for step in range(int(longest[0]) if len(parts) else 0):
        live = order[:np.searchsorted(-longest, -step, side="left")]
        at = starts[live] + step
        reached = best[at] > -np.inf
        at, stop = at[reached], (starts[live] + size[live])[reached]
        single = np.zeros(len(at), bool)
        node, walker, here = np.zeros(len(at), np.int64), np.arange(len(at)), at.copy()
        while len(walker):
            follow = pieces.base[node] + data[here].astype(np.int64)
            ok = (pieces.check[follow] == node) & (here < stop[walker])
            node, walker, here = follow[ok], walker[ok], here[ok] + 1
            ends = pieces.ids[node] >= 0
            at_end, who, number = here[ends], walker[ends], pieces.ids[node[ends]]
            score = best[at[who]] + pieces.scores[number]
            better = score > best[at_end]
            best[at_end[better]], piece[at_end[better]] = score[better], number[better]
            origin[at_end[better]] = at[who[better]]
            single[who[at_end - at[who] == width[at[who]]]] = True
        alone = np.flatnonzero(~single)
        to = np.minimum(at[alone] + width[at[alone]], stop[alone])
        score = best[at[alone]] + pieces.unknown
        better = score > best[to]
        best[to[better]], piece[to[better]], origin[to[better]] = score[better], -1, at[alone[better]]
    found = []
    for start, n in zip(starts.tolist(), size.tolist()):
        ids, at = [], start + n
        while at > start:
            before = int(origin[at])
            ids += [int(piece[at])] if piece[at] >= 0 else pieces.byte_ids[data[before:at][::-1]].tolist()
            at = before
        found.append(np.array(ids[::-1], np.int32))
    return found


class Encoder:
    """Encodes batches of texts, remembering the parts seen last."""

    def __init__(self, pieces: Pieces, remembered: int = 400_000):
        self.pieces, self.remembered = pieces, remembered
        self.known: dict[str, np.ndarray] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null or empty text has none."""
        filled = texts.fill_null("")
        marked = pc.binary_join_element_wise(MARK, pc.replace_substring(filled, " ", MARK), "")
        marked = pc.if_else(pc.equal(filled, ""), "", marked)
        lists = pc.split_pattern(pc.replace_substring_regex(marked, f"([^{MARK}]){MARK}", rf"\1 {MARK}"), " ")
        coded = lists.flatten().dictionary_encode()
        parts = coded.dictionary.to_pylist()
        if len(self.known) + len(parts) > self.remembered:
            self.known.clear()
        new = [p for p in parts if p not in self.known]
        self.known.update(zip(new, segment([p.encode() for p in new], self.pieces)))
        ids = [self.known[p] for p in parts]
        found, at, index = [], 0, coded.indices.to_numpy()
        for n in pc.list_value_length(lists).to_pylist():
            found.append(np.concatenate([ids[i] for i in index[at:at + n]]))
            at += n
        return found


def decode(ids: np.ndarray, pieces: Pieces) -> bytes:
    """The text of ``ids`` as UTF-8: marks become spaces, and the one put before every text is taken off."""
    return b"".join([pieces.texts[i] for i in ids.tolist()])[1:]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add up every text's pieces: returns the id and ``ids``, one row per input row.

    Null and empty texts have no ids; repeated rows are encoded each; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                ids = pa.array(encoder.encode(batch.column(1)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode encoded rows: returns the id, the ids and ``text``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(ids.values.to_numpy(), shared.value).decode("utf-8", "replace") if ids.is_valid else ""
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, "id long, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and the digest of the text that they decode to."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_texts(encode_texts(table(spark, root, "documents"), file), file)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"),
                          F.sha2("text", 256).alias("decoded_sha256"))
