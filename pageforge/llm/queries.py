"""Corpus jobs over the stored tables: each takes a session and a tables folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageforge.llm import chat, divergence, jaccard, lmscore, mixing, packing, pii, quality, repeats, toxicity, vectors
from pageforge.llm.tokens import default_tokenizer
from pageforge.llm.workspace import Workspace, read_corpus_table


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, default_tokenizer())
    return packing.pack(pieces, rows=docs.count())


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree in nine of ten."""
    return jaccard.similar_groups(read_corpus_table(spark, tables_dir, "documents"), width=3, similarity=Fraction(9, 10))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of certain spans, and all spans."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train_span_model(docs)).select("doc_id", "pii_spans")
    certain = F.filter("pii_spans", lambda s: s["certain"])

    def count(kind: str) -> F.Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))


def chat_windows_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what the windows hold."""
    return chat.digest_windows(chat.format_conversations(conversations, default_tokenizer()))


def held_out() -> F.Column:
    """A fixed third of the documents, never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned without the held-out third."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out())
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words a weighted mixture takes from every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    sizes = Workspace(spark).write(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mixture_shares(sizes, mixing.plan_mixture(sizes))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return vectors.similar_vectors(read_corpus_table(spark, tables_dir, "embeddings"))


def benchmark_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better a model of the benchmark texts predicts each document than one of all documents."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return lmscore.score_like_target(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 400-byte passages that occur twice."""
    kept = repeats.remove_repeats(read_corpus_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their vocabulary, and by which terms."""
    return divergence.source_divergence(read_corpus_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned without a held-out fifth."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus_table(spark, tables_dir, "labels").where(~apart)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(apart, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
