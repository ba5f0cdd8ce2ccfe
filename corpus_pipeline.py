"""From raw documents to clean, tokenised training text, in stages.

Each stage takes all documents that the one before it kept. ``run`` writes
every stage's result to the shared work folder, so that a lost executor costs
one stage's partition and not the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm import decontamination, minhash, pieces, quality, secrets
from tripgraph.llm.components import stored
from tripgraph.llm.jobs import read_table
from tripgraph.session import new_work_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for the texts in ``found``, named by ``doc_id`` and ``version``, a hash of the text.

    Other texts under the same id stay, and so do other texts without an id.
    """
    gone = found.select(F.col("doc_id").alias("gone"), "version").distinct()
    same = docs["doc_id"].eqNullSafe(F.col("gone")) & (F.xxhash64(docs["text"]) == F.col("version"))
    return docs.join(gone, same, "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return without(docs, quality.score(docs, model).where(F.col("score") < quality.ACCEPTED))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, where ids tell documents apart.

    Texts under a shared id, or without one, are documents of their own; a row
    that repeats id and text is a copy.
    """
    repeated = stored(
        docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared")),
        "shared-ids",
    )
    # Documents without an id of their own are named by a hash instead; all others keep their id.
    unclear = F.col("doc_id").isNull() | F.col("shared").isNotNull()
    named = docs.join(repeated, F.col("doc_id") == F.col("shared"), "left").withColumn(
        "node", F.when(unclear, F.xxhash64(F.lit("document"), "doc_id", "text")).otherwise(F.col("doc_id").cast("long"))
    )
    groups = minhash.near_duplicates(named, doc_id="node").where("node != component_id")
    left = named.join(groups.select(F.col("node").alias("copy")).distinct(), F.col("node") == F.col("copy"), "left_anti")
    once = left.where(~unclear).unionByName(left.where(unclear).dropDuplicates(["node"]))
    return once.select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return without(docs, decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by placeholders."""
    ledger = secrets.scan_unseen(docs, "doc_id", "text")
    return secrets.redact(docs, "text", ledger).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's id and the ids of its text's pieces."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_redaction", redact_secrets),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
