"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, root) over all that the stage before
it kept.  All but the last return the columns of ``documents``.  Rows without a
``doc_id`` can't be told apart and are left out by the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.near_copies import near_copies
from railyard.llm.packing import pack_documents
from railyard.llm.quality_rules import clean_documents
from railyard.llm.repeated_passages import remove_repeated
from railyard.llm.secrets import labelled_samples, redact_secrets, train_markov_models
from railyard.llm.staging import staged, table


def measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject, and lines that many documents of a source share."""
    return measured(clean_documents(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    groups = near_copies(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes that occur more than once."""
    return measured(remove_repeated(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mark."""
    return measured(redact_secrets(docs, train_markov_models(labelled_samples(docs))))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, writing what each one returns."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
