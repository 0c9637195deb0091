"""Near-copies of documents: a Jaccard join on word shingles.

Two sets as similar as asked differ in few shingles, so they share one among
any few more than that.  Rare shingles are indexed singly, as a prefix of the
set.  A document with too few rare shingles extends its prefix to its frequent
ones, which are indexed in combinations: they are dealt by code into more parts
than two similar sets can differ in, so one part is equal in both.  Documents
under one index entry are compared by short counts first, which rule out most
pairs for certain, and the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.grouping import components, whole_groups
from railyard.llm.shingles import ODD, mixed, shingle_sets
from railyard.llm.staging import staged, table
from railyard.llm.token_counts import slices

#: The most frequent shingles, at most so many, count as frequent: 4 MB of codes.
FREQUENT = 1 << 19
#: Documents that are compared with each other in one step.
BLOCK = 512
TEXT_BYTES = 1 << 20
CELLS = 1 << 22
#: Bounds of how many numbers the short description of a set has.
LEAST_COUNTS, MOST_COUNTS = 128, 1 << 16


class SizeClasses:
    """Classes of set sizes such that similar sets lie in the same or in neighbouring classes."""

    def __init__(self, percent: int):
        self.percent, tops = percent, [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, 100 * tops[-1] // percent))
        self.tops = np.array(tops)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.tops, size))

    def parts(self, number: int) -> int:
        """One more than the shingles in which two similar sets up to this class can differ."""
        return int(2 * self.tops[number] * (100 - self.percent) // (100 + self.percent)) + 1


def index_entries(codes: np.ndarray, frequent: np.ndarray, classes: SizeClasses) -> np.ndarray:
    """Index entries of one set; two similar sets share at least one."""
    size = len(codes)
    if not size:
        return codes
    missing = size - -(-size * classes.percent // 100)
    rare = codes[~frequent]
    own = classes.of(size)
    entries = [mixed(rare[:missing + 1] ^ mixed(np.array([group], np.uint64))) for group in {own // 4, (own + 1) // 4}]
    if len(rare) <= missing:
        often = codes[frequent]
        for number in (own, own + 1):
            parts = classes.parts(number)
            part = (mixed(often ^ ODD) >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(often[order] + ODD), dtype=np.uint64)])
            edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            entries.append(mixed(total[edges[1:]] - total[edges[:-1]] + np.arange(parts, dtype=np.uint64) * ODD)
                           + np.uint64(number))
    return np.concatenate(entries)


def frequent_shingles(texts: DataFrame, words: int, least: int = 16) -> np.ndarray:
    """Codes of the most frequent shingles of all texts, sorted; at most ``FREQUENT``.

    A block of texts passes on only what several of them share.  The choice
    affects the size of the index, never its results.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0, 16 * TEXT_BYTES):
                sets = [s for part in slices(batch, 0, TEXT_BYTES) for s in shingle_sets(part.column(0), words)]
                codes, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts > 2
                yield pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(counts[often])],
                                                 ["code", "n"])

    counted = texts.select("text").mapInArrow(shared, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= least).orderBy(F.desc("n"), "code").limit(FREQUENT).select("code").toPandas()
    return np.sort(top["code"].to_numpy(np.int64).view(np.uint64))


def short_counts(codes: np.ndarray, percent: int) -> bytes:
    """How many shingles fall into each of a number of cells, 255 at most.

    The differences of two sets' counts add up to no more shingles than the
    sets differ in.  With too few cells for their size, unlike sets would have
    like counts, so there are half as many cells, rounded up to a power of two,
    as shingles in which two similar sets of this size can differ.
    """
    half = max(1, len(codes) * (100 - percent) // (100 + percent))
    width = min(max(1 << (half - 1).bit_length(), LEAST_COUNTS), MOST_COUNTS)
    cells = ((codes >> np.uint64(40)) % np.uint64(width)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=width), 255).astype(np.uint8).tobytes()


def may_link(sizes: np.ndarray, counts: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a group may be similar to another one of it, judged by their short counts."""
    widths, possible = np.array([len(c) for c in counts]), np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        # Sets with more cells than this add theirs up to as many.
        at = np.flatnonzero(widths >= width)
        at = at[np.argsort(widths[at], kind="stable")]
        folded = np.stack([np.frombuffer(counts[i], np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int32) for i in at])
        for k in range(min(np.count_nonzero(widths == width), len(at) - 1)):
            apart = np.abs(folded[k + 1:] - folded[k]).sum(axis=1)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[at[k + 1:]] + sizes[at[k]])
            possible[at[k]] |= near.any()
            possible[at[k + 1:]] |= near
    return possible


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it reaches by links."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[size[0], len(np.intersect1d(*sets, assume_unique=True))], [0, size[1]]])
        shared[1, 0] = shared[0, 1]
    else:
        codes, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), size)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, len(codes), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            present = np.zeros((len(sets), 4096), np.float32)
            present[row[a:b], column[a:b] - start] = 1
            shared += present @ present.T
        shared = shared.astype(np.int64)
    near = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    reach = np.arange(len(sets))
    while True:
        better = np.where(near, reach[None, :], len(sets)).min(axis=1, initial=len(sets))
        better = np.minimum(better, reach)
        if (better == reach).all():
            return reach
        reach = better[better]


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that
    the document reaches by links.  Texts without words, null ones included,
    have no shingles and are linked with nothing.  Ids are taken as unique;
    rows without an id are left out; other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                          F.col(text_col).alias("text"))
    often = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, words))
    classes = SizeClasses(percent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = often.value
        for whole in batches:
            for batch in slices(whole, 1, TEXT_BYTES):
                sets = shingle_sets(batch.column(1), words)
                size = np.array([len(s) for s in sets])
                codes = np.concatenate(sets)
                at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
                frequent = known[at] == codes if len(known) else np.zeros(len(codes), bool)
                flags = np.split(frequent, np.cumsum(size)[:-1])
                entries = [index_entries(s, f, classes).view(np.int64) for s, f in zip(sets, flags)]
                ids = batch.column(0).to_numpy()
                one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                two = np.array([mixed(s + ODD).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(size), pa.array(np.where(size, one, ids)),
                     pa.array(np.where(size, two, 0)), pa.array(entries, pa.list_(pa.int64())),
                     pa.array([short_counts(s, percent) for s in sets], pa.binary())],
                    ["id", "n", "one", "two", "entries", "counts"])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            near = may_link(group.column("n").to_numpy(), group.column("counts").to_pylist(), percent)
            yield from group.filter(pa.array(near)).select(["hub", "id"]).to_batches()

    rows = staged(texts.mapInArrow(index, "id long, n long, one long, two long, entries array<long>, counts binary"),
                  "shingle-index")
    equal = rows.groupBy("n", "one", "two").agg(F.min("id").alias("first"), F.any_value("entries").alias("entries"))
    # Dealt by entry once, for the counts and for the join with them.  The join looks for nulls only on its own
    # side, so without the same condition on both, Spark would deal the entries twice.
    posted = (equal.select("first", "n", F.explode("entries").alias("entry")).where("entry IS NOT NULL")
              .repartition("entry"))
    shared = posted.groupBy("entry").agg(F.count("*").alias("k"), F.min("first").alias("hub"), F.min("n").alias("low"),
                                         F.max("n").alias("high"))
    shared = shared.where((F.col("k") > 2) | (F.col("k") == 2) & (100 * F.col("low") >= percent * F.col("high")))
    under = staged(posted.join(shared, "entry").select("hub", F.col("first").alias("id"), "n").distinct(), "entry-groups")
    # Larger groups are compared in blocks anyway; only small ones are read whole by one task.
    large = under.groupBy("hub").count().where(F.col("count") > BLOCK).select("hub")
    described = (under.join(large, "hub", "left_anti").join(rows.select("id", "counts"), "id")
                 .select("hub", "id", "n", "counts").repartition("hub").sortWithinPartitions("hub"))
    members = staged(described.mapInArrow(possible, "hub long, id long")
                     .union(under.join(large, "hub", "left_semi").select("hub", "id")), "candidates")
    labels = components(verified_links(texts, staged(widest_groups(members), "groups"), words, percent))
    first = equal.select("n", "one", "two", "first")
    return (rows.select("id", "n", "one", "two").join(first, ["n", "one", "two"])
            .join(labels.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id")))


def widest_groups(members: DataFrame) -> DataFrame:
    """``members`` (hub, id) without the groups that lie whole in the group of a smaller hub.

    Near copies share many index entries and meet under several hubs; all
    pairs of a group that is left out are compared in the one that holds it.
    """
    outer = members.groupBy(F.col("id").alias("hub")).agg(F.min("hub").alias("outer")).where("outer < hub")
    held = members.select(F.col("hub").alias("outer"), "id", F.lit(1).alias("held"))
    inside = (members.join(outer, "hub").join(held, ["outer", "id"], "left")
              .groupBy("hub").agg((F.count("*") == F.count("held")).alias("whole")).where("whole"))
    return members.join(inside, "hub", "left_anti")


def verified_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all truly similar documents under one ``hub``, as ``a`` and ``b``.

    A large group is cut into blocks, and each pair of blocks is compared in a
    task of its own.  Texts stay where they are read: a table of ``CELLS`` marks
    tells which ids may be needed, and only their sets are sent on.
    """
    cell = F.pmod(F.xxhash64("id"), F.lit(CELLS)).cast("int").alias("cell")
    marks = np.zeros(CELLS, bool)
    marks[members.select(cell).distinct().toPandas()["cell"]] = True
    marked = texts.sparkSession.sparkContext.broadcast(marks)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            wanted = whole.filter(pa.array(marked.value[whole.column(2).to_numpy()]))
            for batch in slices(wanted, 1, TEXT_BYTES):
                found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            ids = group.column("id").to_numpy()
            if len(ids) < 2:
                continue
            codes = group.column("codes").combine_chunks()
            ends = codes.offsets.to_numpy()
            flat = codes.values.to_numpy()
            reach = linked([flat[a:b] for a, b in zip(ends, ends[1:])], percent)
            joined = reach != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[reach[joined]])], ["a", "b"])

    needed = texts.select("id", "text", cell).mapInArrow(sets, "id long, codes array<long>")
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Written, so that its size is known: while it is small, Spark sends it to the sets instead of shuffling them.
    keyed = staged(paired.select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "id"),
                   "compared")
    dealt = keyed.join(needed, "id").select("key", "id", "codes").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(compare, "a long, b long")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document: 90 % of three-word shingles in common."""
    return near_copies(table(spark, root, "documents"))
