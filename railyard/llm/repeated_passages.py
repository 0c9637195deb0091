"""Removal of passages that occur more than once in a corpus.

A passage is a string of ``size`` bytes.  Each one is assigned to an anchor,
the short string in it with the least hash, so equal passages have equal
anchors.  Text around anchors that occur only once needs no further look.  The
rest is dealt by anchor to shards, and each shard finds its repeated passages
with a suffix array and common prefixes.  An anchor with too many different
surroundings is cut into several shards, which are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.grouping import whole_groups
from railyard.llm.shingles import ODD, mixed, powers
from railyard.llm.staging import staged, table
from railyard.llm.suffix_arrays import common_prefixes, suffix_array
from railyard.llm.token_counts import slices

ANCHOR = 32
#: Bytes sorted together, and different surroundings of one anchor in one shard.
SHARD_BYTES = 1 << 20
SHARD_PLACES = 2_048
#: Passages of equal neighbouring anchors that are cut out as one place, and bytes of places sent on together.
STRETCH = 1_024
BATCH_BYTES = 8 << 20
#: A random number per byte, for the rolling codes of anchors.
SPREAD = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` values."""
    count = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    filled[:len(values)] = values
    rows = filled.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[width - 1:width - 1 + count])


def anchors(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of each anchor of a text, and the first and last passage start that it stands for."""
    if len(text) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    base = int(ODD)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(SPREAD[text] * powers(base, len(text)), out=total[1:])
    codes = mixed((total[ANCHOR:] - total[:-ANCHOR]) * powers(pow(base, -1, 1 << 64), len(text) - ANCHOR + 1))
    # The high half of the code decides, and the leftmost place among equals.
    bits = np.uint64(32)
    ranked = (codes >> bits << bits) | np.arange(len(codes), dtype=np.uint64)
    place = (sliding_least(ranked, size - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return codes[place[first]], first, np.append(first[1:], len(place)) - 1


def stretches(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring places of equal anchors.

    In a long run of one character each byte is an anchor; apart, their places
    would hold the run many times over.  Joined places are cut at a fixed
    length, so that those of one run are mostly equal.
    """
    apart = np.ones(len(codes), bool)
    apart[1:] = (codes[1:] != codes[:-1]) | (first[1:] != last[:-1] + 1)
    part = (first - first[apart][np.cumsum(apart) - 1]) // STRETCH
    apart[1:] |= part[1:] != part[:-1]
    head = np.flatnonzero(apart)
    return codes[head], first[head], last[np.append(head[1:], len(codes))[:len(head)] - 1]


def text_bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.empty(0, np.uint8)


def repeated_in_shard(places: list[np.ndarray], size: int, times: np.ndarray) -> list[np.ndarray]:
    """For each text of a shard, which of its passages start more than once, if the text itself occurs ``times``."""
    text = np.concatenate(places)
    ends = np.cumsum([len(p) for p in places])
    whole = np.zeros(len(text), bool)  # starts whose passage ends within the same text
    for end, place in zip(ends, places):
        whole[end - len(place):end - size + 1] = True
    order = suffix_array(text)
    run = np.cumsum(common_prefixes(text, order, size) < size)
    valid = whole[order]
    weight = np.repeat(times, [len(p) for p in places])
    counts = np.bincount(run[valid], weight[order[valid]], minlength=run[-1] + 1)
    repeated = np.zeros(len(text), bool)
    repeated[order[valid & (counts[run] > 1)]] = True
    return [repeated[end - len(p):end - size + 1] for end, p in zip(ends, places)]


def repeated_across(left: list[np.ndarray], right: list[np.ndarray], size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Which passages of two shards also start in the other one, by binary search in sorted passages."""

    def passages(places: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate([np.lib.stride_tricks.sliding_window_view(p, size) for p in places])
        # A closing byte, since numpy ignores zeros at the end of strings.
        return np.ascontiguousarray(np.column_stack([rows, np.ones(len(rows), np.uint8)])).view(f"S{size + 1}").ravel()

    a, b = passages(left), passages(right)
    text = np.concatenate(left)
    ends = np.cumsum([len(p) for p in left])
    number = np.full(len(text), -1)
    number[np.concatenate([np.arange(end - len(p), end - size + 1) for end, p in zip(ends, left)])] = np.arange(len(a))
    order = number[suffix_array(text)]
    order = order[order >= 0]
    ranked = a[order]
    low = np.searchsorted(ranked, b)
    in_b = ranked[np.minimum(low, len(a) - 1)] == b
    at = np.unique(low[in_b])
    step = np.zeros(len(a) + 1, np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, np.searchsorted(ranked, ranked[at], side="right"), -1)
    in_a = np.empty(len(a), bool)
    in_a[order] = np.cumsum(step[:-1]) > 0
    cut = [np.cumsum([len(p) - size + 1 for p in side])[:-1] for side in (left, right)]
    return np.split(in_a, cut[0]), np.split(in_b, cut[1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def repeated_passages(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where texts hold a ``size``-byte passage that also starts anywhere else, in the same text too.

    Returns the id and ``passages``, an array of the first and last start
    (bytes of the UTF-8 text) of each stretch of repeated passages; texts
    without any have no row.  Ids are taken as unique; rows with a null id or
    text, and texts shorter than ``size``, have none; other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= size)).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                codes, times = np.unique(anchors(text_bytes(text), size)[0], return_counts=True)
                rows.append(np.repeat(codes, np.minimum(times, 2)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["id", "codes"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, wanted in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = text_bytes(text)
                codes, first, last = anchors(data, size)
                kept = np.isin(codes, wanted.values.to_numpy().view(np.uint64))
                codes, first, last = stretches(codes[kept], first[kept], last[kept])
                raw = data.tobytes()
                filled = np.cumsum(last - first + size) // BATCH_BYTES
                for some in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(filled)) + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes[some].view(np.int64)), pa.array([key.as_py()] * len(some), pa.int64()),
                         pa.array(first[some]), pa.array([raw[first[k]:last[k] + size] for k in some], pa.binary())],
                        ["anchor", "id", "first", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size_held = 0
        for group in whole_groups(batches):
            if group.column("own").to_numpy().min() != group.column("own").to_numpy().max():
                yield found_in(group, across=True)
                continue
            held.append(group)
            size_held += pc.sum(pc.binary_length(group.column("place"))).as_py()
            if size_held >= SHARD_BYTES:
                yield found_in(pa.concat_tables(held), across=False)
                held, size_held = [], 0
        if held:
            yield found_in(pa.concat_tables(held), across=False)

    def found_in(group: pa.Table, across: bool) -> pa.RecordBatch:
        places = [np.frombuffer(p.as_buffer(), np.uint8) for p in group.column("place")]
        codes = group.column("code").to_numpy()
        if across:
            side = group.column("own").to_numpy()
            left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side != side.min())
            one, two = repeated_across([places[i] for i in left], [places[i] for i in right], size)
            codes, flags = codes[np.concatenate([left, right])], one + two
        else:
            flags = repeated_in_shard(places, size, group.column("times").to_numpy())
        cut = [runs(f) for f in flags]
        count = [len(a) for a, _ in cut]
        starts, ends = (np.concatenate(x).astype(np.int64) for x in zip(*cut))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(codes, count)), pa.array(starts), pa.array(ends - 1)],
                                          ["code", "low", "high"])

    codes = staged(texts.mapInArrow(index, "id long, codes array<long>"), "anchors")
    posted = codes.select("id", F.explode("codes").alias("code"))
    shared = posted.groupBy("code").agg(F.count("*").alias("k")).where("k > 1").select("code")
    wanted = posted.join(shared, "code").groupBy("id").agg(F.collect_set("code").alias("wanted"))
    found = staged(texts.join(wanted, "id").select("id", "text", "wanted").mapInArrow(
        surroundings, "anchor long, id long, first long, place binary").withColumn("code", F.xxhash64("anchor", "place")),
        "anchor-places")

    places = found.groupBy("anchor", "code", "place").agg(F.count("*").alias("times"))
    shards = (found.groupBy("anchor").agg(F.approx_count_distinct("code").alias("places"))
              .select("anchor", F.ceil(F.col("places") / SHARD_PLACES).cast("int").alias("shards")))
    # Few anchors need more than one shard; as a written table their size is known, so the places need no shuffle here.
    split = staged(shards.where("shards > 1"), "split-anchors")
    dealt = places.join(split, "anchor", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod("code", "shards").cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    keyed = paired.select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                          "own", "code", "times", "place")
    repeated = (keyed.repartition("key").sortWithinPartitions("key")
                .mapInArrow(compare, "code long, low long, high long"))
    starts = found.select("id", "code", "first").join(repeated, "code").select(
        "id", F.struct((F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last")).alias("p"))
    return starts.groupBy("id").agg(F.collect_list("p").alias("passages")).withColumnRenamed("id", id_col)


def kept_bytes(text: bytes, passages: list[dict], size: int) -> tuple[bytes, int]:
    """The text without its repeated passages, and how many stretches were taken out."""
    drop = np.zeros(len(text) + 1, np.int64)
    for p in passages:
        drop[p["first"]] += 1
        drop[p["last"] + size] -= 1
    gone = np.cumsum(drop[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(runs(gone)[0])


def remove_repeated(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every repeated passage out of the texts.

    Adds to the columns of ``docs`` none; ``text_col`` holds what is left, and a
    character that was cut in two is dropped.  Null texts stay null.
    """
    found = repeated_passages(docs, size, id_col, text_col).withColumnRenamed(id_col, "passages_id")
    joined = docs.join(found, docs[id_col] == found["passages_id"], "left")

    def cut(text: str | None, passages: list | None) -> str | None:
        return text if not text or not passages else kept_bytes(text.encode(), passages, size)[0].decode("utf-8", "ignore")

    left = F.udf(cut, "string", useArrow=True)(text_col, "passages")
    return joined.select(*(left.alias(c) if c == text_col else docs[c] for c in docs.columns))


def document_repeats(spark: SparkSession, root: str, size: int = 200) -> DataFrame:
    """Bytes that repeated passages take from every document, and a digest of what is left."""
    docs = table(spark, root, "documents").select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, passages in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                left, stretches = kept_bytes(data, passages.as_py() or [], size)
                rows.append((len(data), len(data) - len(left), stretches, sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.join(repeated_passages(docs, size), "doc_id", "left")
    return joined.mapInArrow(measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
