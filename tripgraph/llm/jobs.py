"""Named jobs over the training-data tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm import (
    chat,
    decontamination,
    infilling,
    lines,
    minhash,
    negatives,
    pages,
    personal,
    pieces,
    quality,
    secrets,
    toxicity,
    vectors,
)
from tripgraph.llm.labelled import held_out
from tripgraph.llm.spans import describe_spans


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_digest(kinds: tuple[str, ...], base: tuple[str, ...]) -> list[Column]:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    return [
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(describe_spans({k: F.col(k) for k in base}), 256).alias("base_sha256"),
        describe_spans({k: F.col(k) for k in kinds}).alias("spans"),
    ]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, scanned once per distinct text: counts per kind and positions."""
    documents = read_table(spark, data_dir, "documents")
    ledger = secrets.scan_unseen(documents, "doc_id", "text")
    found = secrets.findings_by_path(documents, "doc_id", "text", ledger)
    kinds = tuple(r.kind for r in secrets.RULES)
    return found.select("doc_id", *_span_digest(kinds, ("assign", "access", "hex")))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the loss text read back from the formatted text."""
    loss = chat.loss_text(F.col("turns"))
    return chat.format_conversations(turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(chat.transcript(F.col("turns")), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of which items."""
    hits = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of distinct four-word shingles and its group of near-duplicates."""
    groups = minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _classified(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that its text is good, learnt from labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train(documents, read_table(spark, data_dir, "labels"))
    return _classified(quality.score(documents, model), quality.ACCEPTED)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that its text is toxic, learnt from labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(documents, read_table(spark, data_dir, "labels"))
    return _classified(toxicity.score(documents, model), 0.5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the ids of its pieces, how many they are, and whether they decode to the text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), pieces.read_model())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its links within its label and its group of near-duplicates."""
    groups = vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and positions."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"))
    base = tuple(personal.KINDS)
    return found.select("doc_id", *_span_digest((*base, "learnt"), base))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    table = read_table(spark, data_dir, "pages")
    found = pages.main_text(table, pages.train(table))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: measures of its text and whether it is kept, shared lines of its host left out."""
    judged = lines.judge(read_table(spark, data_dir, "documents"))
    return judged.withColumnRenamed("failed", "base_failed")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return negatives.hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fill-in-the-middle form, the lengths of the parts, and digests of the output and of the text restored from it."""
    cut = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    text = infilling.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )
