"""From raw documents to packed training sequences.

Each stage takes (session, documents, tables folder) and works on all that the
stage before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageforge.llm import jaccard, mixing, packing, pii, quality
from pageforge.llm.tokens import default_tokenizer
from pageforge.llm.workspace import Workspace, read_corpus_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores if the documents have such a column."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely poor than good.

    A null or empty text has the score of a text without features.
    """
    model = quality.train_quality(docs, read_corpus_table(spark, tables_dir, "labels"))
    score = free_name(docs, "quality_score")
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.5).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies.

    Rows that repeat both id and text stay once.  Documents without words are
    like no other and stay.
    """
    groups = jaccard.similar_groups(docs)
    name = free_name(docs, "first_id")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(name))
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; null texts stay null."""
    return pii.mask_personal_data(docs, pii.train_span_model(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words.

    A document without words has no share: it stays only where its whole
    source does.
    """
    space = Workspace(spark)
    sizes = space.write(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix(docs, space.write(mixing.plan_mixture(sizes)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048.

    Every piece has its token ids, its sequence and its offset there.  Pieces
    are placed without their ids, which would fill the memory of a task.
    """
    pieces = Workspace(spark).write(packing.token_pieces(docs, default_tokenizer(), keep_ids=True))
    placed = packing.pack(pieces.drop("ids"), rows=pieces.count())
    return pieces.join(placed.select("row_key", "piece", "sequence_id", "offset"), ["row_key", "piece"])


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_private),
    ("source mixture", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, each written and read again by the next."""
    space = Workspace(spark)
    docs = read_corpus_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = space.write(stage(spark, docs, tables_dir))
    return docs
