"""Quality rules for documents, in DataFrame functions only.

Besides rules on a text alone, lines that many documents of one host share
(menus, notices, signatures) are found by counting documents per normalised
line.  A document left with little text without such lines is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.staging import staged, table

SPACES = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Least window codes kept per text to compare texts, and those of them under which texts look for near copies.
SKETCH, KEYS = 64, 8


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")


def windows_of(codes: Column) -> Column:
    """Hash of every run of five word codes; empty for fewer than five words."""
    starts = F.when(F.size(codes) >= 5, F.sequence(F.lit(0), F.size(codes) - 5)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(5))))


def repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice in the text."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(by_hash: Column) -> Column:
        twice = F.transform(by_hash, lambda x, j: F.when(
            (x.h == F.get(by_hash, j - 1).h) | (x.h == F.get(by_hash, j + 1).h), x.i))
        return F.array_sort(F.filter(twice, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda i, j: F.least(F.lit(5), F.coalesce(F.get(at, j + 1) - i, F.lit(5))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    # A one-element array binds its element to a name, so that each step is computed once.
    once = F.transform(F.transform(F.array(ranked), starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.get(once, F.lit(0))).otherwise(0)


def line_code(line: Column) -> Column:
    """A code of a line that ignores case and blanks around it."""
    return F.xxhash64(F.lower(F.trim(line)))


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """Counts per document, its lines as (code, chars), and what tells copies: ``digest`` and ``sketch``.

    The digest is of the whole text without white space and case.  The sketch
    holds the least window codes, a fair sample of all windows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                       text.alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    # A column of its own: inside the windows' function the codes would be computed anew for each window.
    rows = rows.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("windows", windows_of(F.col("codes")))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.trim(F.translate(x, SPACES, " " * 5)) != ""))
    return rows.select(
        "id", "host", F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.xxhash64(F.lower(F.translate("text", SPACES + " ", ""))).alias("digest"),
        F.slice(F.array_sort(F.array_distinct("windows")), 1, SKETCH).alias("sketch"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("line_chars"),
        F.transform("lines", lambda x: F.struct(line_code(x).alias("code"), F.length(x).alias("chars"))).alias("lines"))


def near_copy_families(texts: DataFrame, least_alike: float = 0.7) -> DataFrame:
    """For texts (host, digest, sketch) that are near copies of another one of their host, a ``family`` they share.

    Texts with one of their least window codes in common are compared with the
    first of them only, so pairs grow no faster than texts.  Near copies share
    80 % of their windows; the limit is lower as a sketch only estimates that.
    Pages that share a template, but have a fifth of text of their own, share less.
    """
    keys = texts.select("host", "digest", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    firsts = keys.groupBy("host", "key").agg(F.min("digest").alias("family"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keys.join(firsts, ["host", "key"]).where("digest != family").select("host", "digest", "family").distinct()
    first = texts.select("host", F.col("digest").alias("family"), F.col("sketch").alias("other"))
    least = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    alike = F.size(F.array_intersect(F.array_intersect("sketch", "other"), least)) >= least_alike * F.size(least)
    return (pairs.join(texts, ["host", "digest"]).join(first, ["host", "family"]).where(alike)
            .groupBy("host", "digest").agg(F.min("family").alias("family")))


def frequent_lines(measured: DataFrame, least_documents: int = 50, share: float = 0.005) -> DataFrame:
    """Lines (host, code) that more different documents of a host hold than its limit.

    The limit is a ``share`` of the host's documents, so that a host gets the
    same verdicts at every size, but ``least_documents`` at least.  Copies and
    near copies of a document count once, so that they don't make each other's
    lines frequent.  Plain counts, which are never lower and add up before the
    shuffle, choose the lines that are counted so.
    """
    limit = F.greatest(F.lit(least_documents), F.ceil(F.count("*") * share)).alias("limit")
    limits = staged(measured.groupBy("host").agg(limit), "host-limits")
    lines = measured.select("host", "digest", F.explode(F.array_distinct(F.transform("lines", lambda x: x.code))).alias("code"))

    def often(held: DataFrame) -> DataFrame:
        counted = held.groupBy("host", "code").agg(F.count("*").alias("texts"))
        return staged(counted.join(limits, "host").where("texts > limit").select("host", "code"), "often-held-lines")

    held = staged(lines.join(often(lines), ["host", "code"]).distinct(), "held-lines")
    held = held.join(often(held), ["host", "code"])
    texts = (measured.select("host", "digest", "sketch").join(held, ["host", "digest"], "left_semi")
             .groupBy("host", "digest").agg(F.first("sketch").alias("sketch")))
    families = near_copy_families(staged(texts, "texts-to-compare"))
    counted = (held.join(families, ["host", "digest"], "left")
               .groupBy("host", "code").agg(F.countDistinct(F.coalesce("family", "digest")).alias("documents")))
    return counted.join(limits, "host").where("documents > limit").select("host", "code")


def judged_documents(docs: DataFrame, id_col: str, text_col: str, host_col: str, least_documents: int, share: float,
                     least_left: float) -> DataFrame:
    """Counts and verdict of every row, with the codes and characters of its frequent lines."""
    rows = measure_documents(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id())
    measured = staged(rows, "line-measures")
    frequent = staged(frequent_lines(measured, least_documents, share), "frequent-lines")
    lines = measured.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.code", "line.chars")
    removed = lines.join(frequent, ["host", "code"]).groupBy("row").agg(
        F.sum("chars").alias("removed"), F.collect_set("code").alias("codes"))
    removed_chars = F.coalesce("removed", F.lit(0)).cast("long")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = F.col("line_chars") - removed_chars < least_left * F.col("line_chars")
    return measured.drop("lines", "sketch", "digest").join(removed, "row", "left").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"), removed_chars.alias("frequent_line_chars"), "codes")


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        least_documents: int = 50, share: float = 0.005, least_left: float = 0.3) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``base_failed`` marks fewer than 10 words, or over 20 % of words in
    repeated five-word windows.  ``kept`` is false for these, and for documents
    whose text without frequent lines (see :func:`frequent_lines`) is under
    ``least_left`` of its line characters.  One row per input row, repeated
    rows included.  A null text counts as empty and fails; null hosts count as
    one host; other columns are ignored.
    """
    return judged_documents(docs, id_col, text_col, host_col, least_documents, share, least_left).drop(
        "codes").withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    least_documents: int = 50, share: float = 0.005, least_left: float = 0.3) -> DataFrame:
    """Documents that pass :func:`apply_quality_rules`, all columns, without their frequent lines.

    Rows without an id are left out; rows of equal id share the verdict on one of them.
    """
    verdicts = judged_documents(docs, id_col, text_col, host_col, least_documents, share, least_left)
    verdicts = verdicts.where("kept").select(F.col("id").alias("__id"), F.col("codes").alias("__codes")).dropDuplicates(["__id"])
    left = F.filter(F.split(text_col, "\n"), lambda x: ~F.array_contains("__codes", line_code(x)))
    text = F.when(F.col("__codes").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return docs.join(verdicts, docs[id_col] == verdicts["__id"]).withColumn(text_col, text).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return apply_quality_rules(table(spark, root, "documents"))
