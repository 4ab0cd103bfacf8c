"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import ngram_join, packing, queries, repeated_sentences, toxicity
from lakeforge.llm.storage import written


def keeping_columns(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns for ``docs``, with the columns of ``docs``, even those named like the ones it adds."""
    aside = {name: f"__input_{name}" for name in added if name in docs.columns}
    found = step(docs.withColumnsRenamed(aside)).drop(*added)
    return found.withColumnsRenamed({there: name for name, there in aside.items()}).select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted toxic; null and empty texts are judged by the rate of toxic labels."""
    labelled = queries.labelled_texts(spark, folder)
    return keeping_columns(docs, ["score", "predicted", "evidence"], lambda rows: toxicity.score_toxicity(rows, labelled).filter("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies, that of the smallest id; texts without words all stay."""
    return ngram_join.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those left empty by it go."""
    cleaned = repeated_sentences.drop_repeated_sentences(docs).filter("n_removed = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mixed to the target weights; those of scarce domains, languages and sources repeat."""
    return keeping_columns(docs, ["epoch"], queries.mix)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages in order to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
